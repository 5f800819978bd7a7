WITH RECURSIVE links AS (
    SELECT nameOrig, nameDest FROM scored_silver WHERE score > 0.5 AND nameOrig IS NOT NULL AND nameDest IS NOT NULL
),
edges AS (SELECT nameOrig AS account, nameDest AS other FROM links UNION SELECT nameDest, nameOrig FROM links),
connected AS (
    SELECT account, account AS member FROM edges
    UNION
    SELECT other, member FROM connected JOIN edges USING (account) WHERE member < other
),
rings AS (SELECT account, min(member) AS ring FROM connected GROUP BY account)
SELECT account, ring, count(*) OVER (PARTITION BY ring) AS ring_accounts,
       (sum(count(nameOrig)) OVER (PARTITION BY ring))::BIGINT AS ring_alerts
FROM rings LEFT JOIN links ON nameOrig = account
GROUP BY account, ring
