WITH RECURSIVE transfers AS (
    SELECT row_id, step, nameOrig, nameDest, isFraud FROM silver
    WHERE type = 'TRANSFER' AND step IS NOT NULL AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
),
tainted AS (
    SELECT * FROM transfers WHERE isFraud = 1
    UNION
    SELECT later.* FROM tainted JOIN transfers later ON later.nameOrig = tainted.nameDest AND later.step >= tainted.step
)
SELECT nameDest AS account, min(step) AS first_step, count(*) AS tainted_transfers,
       count(*) FILTER (isFraud = 1) > 0 AS direct
FROM tainted
GROUP BY nameDest
