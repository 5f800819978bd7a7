SELECT row_id, isFraud AS label, x AS features, len([value FOR value IN x IF isfinite(value)]) = 10 AS is_complete
FROM history JOIN featured USING (row_id)
WHERE source = 'history' AND isFraud IN (0, 1)
