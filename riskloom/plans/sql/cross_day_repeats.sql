SELECT row_id, batch_date, min(batch_date) OVER same AS first_date,
       arg_min(row_id, (batch_date, row_id)) OVER same AS first_row_id, (batch_date - first_date)::INT AS days_apart
FROM silver
WINDOW same AS (
    PARTITION BY step, type, amount, oldbalanceOrg, newbalanceOrig, oldbalanceDest, newbalanceDest, nameOrig, nameDest
)
QUALIFY batch_date > first_date
