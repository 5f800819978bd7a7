SELECT row_id, x AS features FROM featured WHERE source = 'history'
