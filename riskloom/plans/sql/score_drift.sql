WITH baseline AS (SELECT score FROM production WHERE source = 'history'),
thresholds AS (SELECT score AS threshold FROM baseline UNION SELECT score FROM scored_silver),
expected AS (SELECT threshold, avg((score <= threshold)::INT) AS base_share FROM baseline, thresholds GROUP BY ALL),
actual AS (
    SELECT batch_date, threshold, avg((score <= threshold)::INT) AS day_share
    FROM scored_silver, thresholds GROUP BY ALL
),
distances AS (
    SELECT batch_date, max(abs(day_share - base_share)) AS ks_distance
    FROM actual JOIN expected USING (threshold) GROUP BY ALL
)
SELECT batch_date, count(*) AS row_count, avg(score) AS mean_score, avg((score > 0.5)::INT) AS alert_rate, ks_distance
FROM scored_silver LEFT JOIN distances USING (batch_date)
GROUP BY ALL
