SELECT row_id AS request_id, len(errors) = 0 AS is_valid, errors FROM request_errors
