SELECT topic_partition, topic_offset, version, score AS prediction_proba, score > 0.5 AS is_fraud_alert
FROM routed_messages WHERE status = 'ok'
