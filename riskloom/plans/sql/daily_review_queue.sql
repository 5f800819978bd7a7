SELECT batch_date, (row_number() OVER (PARTITION BY batch_date ORDER BY score * amount DESC, row_id))::INT AS place,
       row_id, nameOrig, nameDest, amount, score, score * amount AS expected_loss
FROM scored_silver
WHERE score > 0.5 AND amount > 0
QUALIFY place <= 50
