SELECT min(row_id) AS first_row_id, batch_date, count(*) AS bronze_rows,
       count(DISTINCT [isFlaggedFraud, isFraud]) AS silver_rows,
       count(DISTINCT isFraud) FILTER (isFraud IN (0, 1)) = 2 AS contradictory
FROM bronze
GROUP BY batch_date, step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest,
         nameOrig, nameDest
HAVING silver_rows > 1
