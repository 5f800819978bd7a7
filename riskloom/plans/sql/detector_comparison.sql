WITH flags AS (
    SELECT *, coalesce(CASE detector WHEN 'model' THEN score > 0.5
                                     WHEN 'model_with_type_rule' THEN score > 0.5 AND type IN ('TRANSFER', 'CASH_OUT')
                                     WHEN 'upstream_flag' THEN isFlaggedFraud = 1
                                     ELSE score > 0.5 OR isFlaggedFraud = 1 END, false) AS flagged
    FROM unnest(['model', 'model_with_type_rule', 'upstream_flag', 'model_or_upstream']) detectors(detector)
    LEFT JOIN scored_silver ON true
)
SELECT detector,
       count(*) FILTER (isFraud = 1 AND flagged) AS tp, count(*) FILTER (isFraud = 0 AND flagged) AS fp,
       count(*) FILTER (isFraud = 1) - tp AS fn, count(*) FILTER (isFraud = 0) - fp AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2,
       nullif(coalesce(sum(amount) FILTER (isFraud = 1 AND NOT flagged), 0), 'NaN'::DOUBLE) AS missed_amount
FROM flags
GROUP BY detector
