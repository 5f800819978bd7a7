SELECT batch_date,
       if(row_number() OVER (ORDER BY batch_date) <= count(*) OVER () // 2, 1, 2) AS finished_in_run,
       count(*) AS silver_rows, count(*) AS gold_rows, count(*) FILTER (score > 0.5) AS predicted_fraud
FROM scored_silver
GROUP BY batch_date
