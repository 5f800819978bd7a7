WITH judged AS (
    SELECT score, if(isFraud = 1 AND amount > 0 AND isfinite(amount), amount, 0) AS loss
    FROM scored_silver WHERE isFraud IN (0, 1)
),
options AS (
    SELECT threshold, count(*) FILTER (score > threshold) AS alerts,
           coalesce(sum(loss) FILTER (score <= threshold), 0) AS missed_amount
    FROM (SELECT score AS threshold FROM judged UNION SELECT 0) LEFT JOIN judged ON true
    GROUP BY threshold
)
SELECT alert_cost, options.*, alerts * alert_cost + missed_amount AS total_cost
FROM options, unnest([100, 1000, 10000, 100000]::DOUBLE[]) costs(alert_cost)
QUALIFY row_number() OVER (PARTITION BY alert_cost ORDER BY total_cost, alerts) = 1
