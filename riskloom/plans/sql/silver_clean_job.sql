SELECT * EXCLUDE (isFlaggedFraud, isFraud) FROM silver
