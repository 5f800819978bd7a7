SELECT row_id, errorBalanceDest FROM featured WHERE source = 'daily'
