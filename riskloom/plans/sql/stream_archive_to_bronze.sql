SELECT topic_partition, topic_offset, sent_at::DATE AS batch_date,
       step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
       nameOrig, nameDest, isFlaggedFraud, isFraud
FROM parsed_messages WHERE status = 'ok'
