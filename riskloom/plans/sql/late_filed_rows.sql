WITH counts AS (
    SELECT batch_date, batch_date - DATE '1970-01-01' - floor((step::BIGINT - 1) / 24)::BIGINT AS suggested,
           count(*) AS row_count, count(*) FILTER (score > 0.5) AS alerts
    FROM scored_silver GROUP BY ALL
),
supported AS (
    SELECT suggested FROM counts WHERE suggested IS NOT NULL GROUP BY suggested
    QUALIFY 4 * sum(row_count) >= max(sum(row_count)) OVER ()
)
SELECT batch_date, suggested - (SELECT min(suggested) FROM supported) AS days_late, row_count, alerts FROM counts
