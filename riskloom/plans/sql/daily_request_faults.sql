WITH dated AS (
    SELECT request_id, errors, received_at::DATE AS request_date, count(*) OVER (PARTITION BY request_date) AS total
    FROM decision_requests JOIN request_errors ON row_id = request_id
)
SELECT request_date, error, count(*) AS requests, min(request_id) AS first_request_id, count(*) / total AS share
FROM dated, unnest(errors) faults(error)
GROUP BY request_date, error, total
