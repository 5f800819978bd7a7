SELECT DISTINCT alias_name, dense_rank() OVER down AS point, score AS threshold,
       (sum(isFraud) OVER down)::BIGINT AS tp, (sum(1 - isFraud) OVER down)::BIGINT AS fp,
       avg(isFraud) OVER down AS precision,
       tp / greatest(sum(isFraud) OVER whole, 1) AS recall,
       fp / greatest(sum(1 - isFraud) OVER whole, 1) AS false_positive_rate
FROM silver JOIN alias_scores USING (row_id)
WHERE source = 'daily' AND isFraud IN (0, 1) AND alias_name IN ('produccion', 'challenger')
WINDOW whole AS (PARTITION BY alias_name), down AS (PARTITION BY alias_name ORDER BY margin DESC)
