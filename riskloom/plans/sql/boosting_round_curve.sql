WITH staged AS (
    SELECT data_set, isFraud, (row_number() OVER so_far - 1)::INT AS trees,
           1 / (1 + exp(-sum(leaf) OVER so_far)) AS score
    FROM (SELECT 'training' AS data_set, 'history' AS source, row_id, isFraud FROM history
          UNION ALL SELECT 'daily', 'daily', row_id, isFraud FROM silver)
    JOIN leaves USING (source, row_id) JOIN aliases USING (version)
    WHERE alias_name = 'challenger' AND isFraud IN (0, 1)
    WINDOW so_far AS (PARTITION BY source, row_id ORDER BY tree)
)
SELECT data_set, trees, avg(-ln(greatest(if(isFraud = 1, score, 1 - score), 1e-15))) AS log_loss,
       5 * count(*) FILTER (isFraud = 1 AND score > 0.5)
           / greatest(4 * sum(isFraud) + count(*) FILTER (score > 0.5), 1) AS f2
FROM staged
GROUP BY ALL
