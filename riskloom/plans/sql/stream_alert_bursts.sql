WITH alerts AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY nameDest ORDER BY sent_at) + INTERVAL 60 MINUTE AS is_start
    FROM routed_messages WHERE route = 'alert' AND nameDest IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY nameDest ORDER BY sent_at) AS burst FROM alerts)
SELECT nameDest, min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS alerts,
       nullif(coalesce(sum(amount), 0), 'NaN'::DOUBLE) AS total_amount, max(score) AS max_score
FROM numbered
GROUP BY nameDest, burst
