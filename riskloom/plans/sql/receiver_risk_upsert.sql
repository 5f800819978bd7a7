SELECT nameDest, count(*) AS transactions, count(*) FILTER (score > 0.5) AS alerts,
       nullif(coalesce(sum(amount) FILTER (score > 0.5), 0), 'NaN'::DOUBLE) AS alert_amount,
       max(score) AS max_score, min(batch_date) AS first_date, max(batch_date) AS last_date,
       max(batch_date) FILTER (score > 0.5) AS last_alert_date
FROM scored_silver
WHERE nameDest IS NOT NULL
GROUP BY nameDest
