WITH copies AS (
    SELECT version, row_number() OVER (ORDER BY version) AS daily, row_number() OVER (ORDER BY version DESC) AS live
    FROM model_versions
),
items AS (
    SELECT 'batch' AS path, batch_date AS item_date, 'daily' AS model_name, version, score, score AS compared
    FROM scored_silver
    UNION ALL SELECT 'decision', received_at::DATE, 'daily', version, score, rounded FROM judged_requests WHERE is_risky
    UNION ALL
    SELECT 'stream', sent_at::DATE, 'live', version, score, score
    FROM messages JOIN challenger USING (row_id) WHERE source = 'message'
)
SELECT path, item_date, model_name, if(model_name = 'daily', daily, live) AS version, count(*) AS scored,
       avg(score) AS mean_score, count(*) FILTER (compared > 0.5) AS flagged
FROM items JOIN copies USING (version) GROUP BY ALL
