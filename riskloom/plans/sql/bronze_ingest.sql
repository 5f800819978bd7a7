SELECT row_id, if(batch_date IS NULL, 'quarantine', 'bronze') AS destination, batch_date, * EXCLUDE (row_id, batch_date)
FROM incoming
