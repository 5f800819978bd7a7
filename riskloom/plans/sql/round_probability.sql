SELECT request_id, score, rounded AS probability FROM judged_requests WHERE outcome <> 'REJECTED'
