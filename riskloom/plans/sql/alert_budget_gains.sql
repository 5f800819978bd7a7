WITH queue AS (
    SELECT *, row_number() OVER (ORDER BY score DESC, row_id) AS place, count(*) OVER () AS n,
           sum(isFraud) OVER () AS all_frauds
    FROM scored_silver WHERE isFraud IN (0, 1)
)
SELECT budget_per_mille, count(row_id) AS reviewed, min(score) AS lowest_score,
       count(*) FILTER (isFraud = 1) AS frauds_caught,
       nullif(coalesce(sum(amount) FILTER (isFraud = 1), 0), 'NaN'::DOUBLE) AS amount_caught,
       frauds_caught / greatest(reviewed, 1) AS precision, frauds_caught / greatest(max(all_frauds), 1) AS recall
FROM unnest([1, 2, 5, 10, 20, 50, 100, 200, 500, 1000]) budgets(budget_per_mille)
LEFT JOIN queue ON place <= ceil(n * budget_per_mille / 1000)
GROUP BY budget_per_mille
