SELECT batch_date, row_id, if(source = 'resent', 'resent', 'first') AS delivery,
       step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, nameOrig, nameDest,
       (score > 0.5)::INT AS prediction_isfraud
FROM cleaned JOIN production USING (source, row_id)
WHERE source = 'resent' OR batch_date NOT IN (SELECT batch_date FROM cleaned WHERE source = 'resent')
