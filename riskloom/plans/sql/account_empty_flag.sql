SELECT row_id, is_account_empty FROM featured WHERE source = 'daily'
