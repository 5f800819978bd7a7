SELECT tp + fp + fn + tn AS row_count,
       (tp + tn) / nullif(row_count, 0) AS accuracy,
       ((tp + fn) * precision + (tn + fp) * tn / greatest(tn + fn, 1)) / nullif(row_count, 0) AS weighted_precision,
       accuracy AS weighted_recall,
       ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
           / nullif(row_count, 0) AS weighted_f1,
       (SELECT avg(-ln(greatest(if(isFraud = 1, score, 1 - score), 1e-15))) FROM scored_history) AS log_loss,
       roc_auc
FROM production_quality WHERE data_set = 'history'
