SELECT batch_date, unlabelled, tp, fp, fn, tn, precision, recall, f2, average_precision,
       sum(5 * tp) OVER week / greatest(sum(5 * tp + 4 * fn + fp) OVER week, 1) AS f2_7d
FROM (SELECT batch_date, count(*) - count(*) FILTER (isFraud IN (0, 1)) AS unlabelled FROM silver GROUP BY ALL)
JOIN production_quality ON data_set = batch_date::VARCHAR
WINDOW week AS (ORDER BY batch_date RANGE INTERVAL 6 DAY PRECEDING)
