WITH seen AS (
    SELECT step, count(batch_date) > 0 AS in_files, count(sent_at) > 0 AS in_stream, max(score) > 0.5 AS is_alert
    FROM (SELECT * FROM scored_silver UNION ALL BY NAME SELECT * FROM routed_messages WHERE status = 'ok')
    GROUP BY step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
)
SELECT step, count(*) FILTER (in_files AND in_stream) AS in_both,
       count(*) FILTER (NOT in_stream) AS files_only, count(*) FILTER (NOT in_files) AS stream_only,
       count(*) FILTER (NOT in_stream AND is_alert) AS files_only_alerts,
       count(*) FILTER (NOT in_files AND is_alert) AS stream_only_alerts
FROM seen
GROUP BY step
