SELECT * EXCLUDE (source, x) FROM featured WHERE source = 'daily'
