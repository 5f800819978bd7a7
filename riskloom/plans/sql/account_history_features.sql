WITH sent AS (
    SELECT own.row_id, count(past.row_id) AS sent_before,
           count(*) FILTER (own.step::BIGINT - past.step <= 24) AS sent_24h,
           nullif(sum(past.amount) / count(past.amount), 'NaN'::DOUBLE) AS mean_amount_before,
           min(own.step::BIGINT - past.step) AS steps_since_last,
           nullif(first(own.oldbalanceOrg - past.newbalanceOrig ORDER BY past.step DESC, past.row_id DESC),
                  'NaN'::DOUBLE) AS balance_jump,
           if(own.nameDest IS NULL, NULL, count(*) FILTER (past.nameDest = own.nameDest) = 0) AS new_receiver
    FROM silver own LEFT JOIN silver past ON past.nameOrig = own.nameOrig AND past.step < own.step
    WHERE own.nameOrig IS NOT NULL AND own.step IS NOT NULL
    GROUP BY own.row_id, own.nameDest
),
received AS (
    SELECT own.row_id, count(DISTINCT past.nameOrig) AS receiver_senders
    FROM silver own LEFT JOIN silver past ON past.nameDest = own.nameDest AND past.step < own.step
    WHERE own.nameDest IS NOT NULL AND own.step IS NOT NULL
    GROUP BY own.row_id
)
SELECT row_id, sent_before, sent_24h, mean_amount_before, steps_since_last, balance_jump, receiver_senders, new_receiver
FROM silver LEFT JOIN sent USING (row_id) LEFT JOIN received USING (row_id)
