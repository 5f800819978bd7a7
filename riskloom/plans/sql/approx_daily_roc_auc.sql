SELECT version, try_cast(data_set AS DATE) AS batch_date, tp + fn AS frauds, fp + tn AS "others", roc_auc
FROM quality WHERE batch_date IS NOT NULL AND tp + fn + fp + tn > 0
