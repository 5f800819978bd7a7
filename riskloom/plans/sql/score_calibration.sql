SELECT band::INT AS band, count(row_id) AS row_count, count(*) FILTER (isFraud = 1) AS frauds,
       avg(score) AS mean_score, avg(isFraud) AS fraud_rate, avg((score - isFraud) ** 2) AS brier
FROM range(10) bands(band)
LEFT JOIN scored_silver ON isFraud IN (0, 1) AND least(floor(10 * score), 9) = band
GROUP BY band
