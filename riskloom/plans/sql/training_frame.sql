SELECT * EXCLUDE (type, nameOrig, nameDest, isFlaggedFraud, isFraud), isFraud AS label
FROM history WHERE isFraud IN (0, 1)
