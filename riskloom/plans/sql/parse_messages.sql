SELECT topic_partition, topic_offset, status,
       step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
FROM parsed_messages
