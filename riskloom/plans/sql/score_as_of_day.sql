WITH dated AS (
    SELECT source, row_id, batch_date, (score > 0.5)::INT AS prediction_now,
           (SELECT arg_max(version, (set_at, change_id)) FROM model_aliases
            WHERE alias_name = 'produccion' AND set_at < batch_date + 1) AS version
    FROM scored_silver
)
SELECT row_id, batch_date, version, score AS score_then, (score > 0.5)::INT AS prediction_then, prediction_now
FROM dated LEFT JOIN scores USING (source, row_id, version)
