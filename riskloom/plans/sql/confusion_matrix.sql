SELECT actual, predicted, count(row_id) AS row_count,
       count(row_id) / greatest(sum(count(row_id)) OVER (PARTITION BY actual), 1) AS share_of_actual
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(actual, predicted)
LEFT JOIN scored_history ON isFraud = actual AND (score > 0.5)::INT = predicted
GROUP BY actual, predicted
