SELECT alias_name, unnest(['f2_score_custom', 'auc_pr_custom', 'recall_custom']) AS metric, version,
       unnest([f2, average_precision, recall]) AS metric_value
FROM quality JOIN aliases USING (version)
WHERE data_set = 'history'
