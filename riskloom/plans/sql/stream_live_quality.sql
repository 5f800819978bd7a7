SELECT time_bucket(INTERVAL 6 HOUR, sent_at) - to_hours(hours_back) AS window_start,
       count(*) FILTER (isFraud = 1 AND score > 0.5) AS tp, count(*) FILTER (isFraud = 0 AND score > 0.5) AS fp,
       count(*) FILTER (isFraud = 1) - tp AS fn, count(*) FILTER (isFraud = 0) - fp AS tn,
       tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS f2
FROM routed_messages, unnest([0, 6, 12, 18]) starts(hours_back)
WHERE isFraud IN (0, 1)
GROUP BY window_start
