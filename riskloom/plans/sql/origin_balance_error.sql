SELECT row_id, errorBalanceOrig FROM featured WHERE source = 'daily'
