SELECT topic_partition, topic_offset, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
FROM parsed_messages JOIN topic_messages USING (topic_partition, topic_offset)
WHERE status = 'ok'
