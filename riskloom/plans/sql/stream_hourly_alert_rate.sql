SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS messages,
       count(*) FILTER (route = 'corrupt') AS corrupt, count(*) FILTER (route = 'alert') AS alerts,
       nullif(coalesce(sum(amount) FILTER (route = 'alert'), 0), 'NaN'::DOUBLE) AS alert_amount,
       alerts / greatest(count(*) - corrupt, 1) AS alert_rate
FROM routed_messages
GROUP BY hour_start
