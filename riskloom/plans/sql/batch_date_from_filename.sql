SELECT row_id, file_name, batch_date FROM incoming
