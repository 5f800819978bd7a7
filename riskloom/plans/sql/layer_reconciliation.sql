SELECT batch_date, count(*) AS bronze_rows, count(*) - count(score) AS repeats_removed, count(score) AS silver_rows,
       count(*) FILTER (score > 0.5) AS predicted_fraud, count(*) FILTER (score <= 0.5) AS predicted_legitimate,
       nullif(coalesce(sum(amount), 0), 'NaN'::DOUBLE) AS bronze_amount,
       nullif(coalesce(sum(amount) FILTER (score IS NOT NULL), 0), 'NaN'::DOUBLE) AS silver_amount,
       nullif(coalesce(sum(amount) FILTER (score > 0.5), 0), 'NaN'::DOUBLE) AS alert_amount
FROM bronze LEFT JOIN (SELECT row_id, score FROM scored_silver) USING (row_id)
GROUP BY batch_date
