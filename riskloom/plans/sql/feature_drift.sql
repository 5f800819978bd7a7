WITH cells AS (
    SELECT source, batch_date, feature, x[position] AS value
    FROM (SELECT 'history' AS source, row_id, NULL::DATE AS batch_date FROM history
          UNION ALL SELECT 'daily', row_id, batch_date FROM silver)
    JOIN featured USING (source, row_id), feature_names
),
sorted AS (
    SELECT feature, list_sort(list(value) FILTER (source = 'history' AND value IS NOT NULL)) AS known
    FROM cells GROUP BY feature
),
deciles AS (SELECT feature, [known[(k * len(known) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted),
binned AS (
    SELECT batch_date, feature, if(value IS NULL, 10, len([edge FOR edge IN edges IF edge < value])) AS own_bin
    FROM cells JOIN deciles USING (feature)
),
shares AS (
    SELECT batch_date, feature, bin, count(*) FILTER (own_bin = bin) AS n, (n + 0.5) / (count(*) + 5.5) AS share
    FROM binned, range(11) bins(bin) GROUP BY batch_date, feature, bin
),
paired AS (
    SELECT day.*, coalesce(base.share, 1 / 11) AS base_share
    FROM shares day LEFT JOIN (SELECT * FROM shares WHERE batch_date IS NULL) base USING (feature, bin)
    WHERE day.batch_date IS NOT NULL
)
SELECT batch_date, feature, sum((share - base_share) * ln(share / base_share)) AS psi,
       max(n) FILTER (bin = 10) AS missing_rows
FROM paired
GROUP BY ALL
