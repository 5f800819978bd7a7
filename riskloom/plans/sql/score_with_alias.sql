SELECT row_id, version, score AS probability, (score > 0.5)::INT AS prediction
FROM challenger WHERE source = 'daily'
