WITH RECURSIVE links AS (
    SELECT nameOrig, nameDest, max((score > 0.5)::INT) AS alerted, count(*) OVER (PARTITION BY nameOrig) AS payees
    FROM scored_silver WHERE type IN ('TRANSFER', 'CASH_OUT') AND nameOrig <> nameDest
    GROUP BY nameOrig, nameDest
),
accounts AS (
    SELECT account, max(alerted) AS alerted
    FROM (SELECT nameDest AS account, alerted FROM links UNION ALL SELECT nameOrig, 0 FROM links)
    GROUP BY account
),
-- An account also passes nothing to itself, which keeps it in every step.
flows AS (SELECT nameOrig, nameDest, 1 / payees AS share FROM links UNION ALL SELECT account, account, 0 FROM accounts),
risks AS (
    SELECT 0 AS steps, account, alerted, alerted::DOUBLE AS risk FROM accounts
    UNION ALL
    SELECT steps + 1, accounts.account, accounts.alerted, 0.15 * accounts.alerted + 0.85 * sum(risk * share)
    FROM risks JOIN flows ON nameOrig = risks.account JOIN accounts ON accounts.account = nameDest
    WHERE steps < 10
    GROUP BY steps, accounts.account, accounts.alerted
)
SELECT account, alerted, risk FROM risks WHERE steps = 10
