SELECT batch_date, count(row_id) > 0 AS present, count(DISTINCT file_name) AS file_count, count(row_id) AS row_count
FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE AS batch_date FROM bronze)
LEFT JOIN bronze USING (batch_date)
GROUP BY batch_date
