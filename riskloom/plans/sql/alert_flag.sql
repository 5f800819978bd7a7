SELECT topic_partition, topic_offset,
       step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       score AS prediction_proba, score > 0.5 AS is_fraud_alert
FROM routed_messages JOIN topic_messages USING (topic_partition, topic_offset)
