SELECT batch_date, count(*) AS predictions FROM silver GROUP BY batch_date
