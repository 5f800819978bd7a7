SELECT alert.row_id, alert.nameDest, alert.step, nullif(count(near.row_id), 0) AS received_24h,
       sum((near.score > 0.5)::INT)::BIGINT AS alerts_24h,
       if(received_24h IS NULL, NULL, nullif(coalesce(sum(near.amount), 0), 'NaN'::DOUBLE)) AS amount_24h
FROM scored_silver alert
LEFT JOIN scored_silver near
    ON near.nameDest = alert.nameDest AND near.step BETWEEN alert.step::BIGINT - 23 AND alert.step
WHERE alert.score > 0.5
GROUP BY alert.row_id, alert.nameDest, alert.step
