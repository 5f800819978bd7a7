WITH timed AS (
    SELECT 'message' AS source, row_id, topic_partition, topic_offset,
           (SELECT arg_max(version, (set_at, change_id)) FROM model_aliases
            WHERE alias_name = 'produccion' AND set_at <= sent_at) AS version
    FROM parsed_messages WHERE status = 'ok'
)
SELECT topic_partition, topic_offset, version, score AS prediction_proba, score > 0.5 AS is_fraud_alert
FROM timed LEFT JOIN scores USING (source, row_id, version)
