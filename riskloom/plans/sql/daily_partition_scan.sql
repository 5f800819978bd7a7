SELECT * EXCLUDE (file_name) FROM bronze WHERE batch_date = DATE '2026-04-15'
