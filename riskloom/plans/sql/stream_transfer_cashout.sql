SELECT transfer.topic_partition AS transfer_partition, transfer.topic_offset AS transfer_offset,
       cashout.topic_partition AS cashout_partition, cashout.topic_offset AS cashout_offset,
       transfer.nameDest AS account, transfer.amount AS transfer_amount, cashout.amount AS cashout_amount
FROM routed_messages transfer JOIN routed_messages cashout ON cashout.nameOrig = transfer.nameDest
WHERE transfer.type = 'TRANSFER' AND transfer.route = 'alert' AND cashout.type = 'CASH_OUT'
  AND cashout.sent_at BETWEEN transfer.sent_at AND transfer.sent_at + INTERVAL 120 MINUTE
