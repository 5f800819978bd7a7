SELECT row_id AS request_id, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest
FROM valid_requests
