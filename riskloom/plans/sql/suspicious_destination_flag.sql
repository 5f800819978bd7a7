SELECT row_id, is_error_destiny_suspicious FROM featured WHERE source = 'daily'
