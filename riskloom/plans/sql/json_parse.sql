SELECT topic_partition, topic_offset, status,
       if(status = 'ok', struct_pack(step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest),
          NULL) AS "transaction"
FROM parsed_messages JOIN topic_messages USING (topic_partition, topic_offset)
