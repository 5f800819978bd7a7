SELECT * EXCLUDE (type, nameOrig, nameDest, isFlaggedFraud) FROM history
