SELECT * EXCLUDE (isFlaggedFraud, isFraud, source, version, margin, score), (score > 0.5)::INT AS prediction_isfraud
FROM scored_silver
