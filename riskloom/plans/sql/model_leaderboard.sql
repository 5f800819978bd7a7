SELECT version, (row_number() OVER (ORDER BY f2 DESC, version DESC))::INT AS place,
       tp, fp, fn, tn, recall, f2, average_precision, roc_auc
FROM quality WHERE data_set = 'silver'
