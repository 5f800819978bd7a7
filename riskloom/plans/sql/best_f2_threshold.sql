WITH risky AS (SELECT * FROM scored_silver WHERE isFraud IN (0, 1) AND type IN ('TRANSFER', 'CASH_OUT'))
SELECT type, threshold,
       count(*) FILTER (isFraud = 1 AND score >= threshold) AS tp,
       count(*) FILTER (isFraud = 0 AND score >= threshold) AS fp,
       count(*) FILTER (isFraud = 1 AND score < threshold) AS fn,
       5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
       5 * count(*) FILTER (isFraud = 1 AND score > 0.5) / greatest(4 * (tp + fn) + count(*) FILTER (score > 0.5), 1)
           AS default_f2
FROM risky JOIN (SELECT DISTINCT type, score AS threshold FROM risky) USING (type)
GROUP BY type, threshold
QUALIFY row_number() OVER (PARTITION BY type ORDER BY f2 DESC, threshold DESC) = 1
