SELECT received_at::DATE AS request_date, outcome, count(*) AS requests, sum(amount) AS total_amount
FROM judged_requests
GROUP BY ALL
