SELECT * EXCLUDE (batch_date, isFlaggedFraud, isFraud) FROM incoming
