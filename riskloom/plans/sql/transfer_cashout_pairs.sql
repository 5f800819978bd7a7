SELECT transfer.row_id AS transfer_row_id, cashout.row_id AS cashout_row_id, transfer.nameDest AS account,
       transfer.amount, cashout.step - transfer.step AS steps_apart,
       (transfer.score > 0.5)::INT + (cashout.score > 0.5)::INT AS alerted_legs
FROM scored_silver transfer
JOIN scored_silver cashout ON cashout.nameOrig = transfer.nameDest AND cashout.amount = transfer.amount
WHERE transfer.type = 'TRANSFER' AND cashout.type = 'CASH_OUT' AND cashout.step::BIGINT - transfer.step BETWEEN 0 AND 24
QUALIFY row_number() OVER (PARTITION BY transfer.row_id ORDER BY cashout.step, cashout.row_id) = 1
