SELECT step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, score AS prediction_proba
FROM incoming JOIN production USING (row_id)
WHERE source = 'daily' AND score > 0.5
