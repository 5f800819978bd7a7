SELECT request_id, type, score, if(is_risky, score, 0) AS gated_score FROM judged_requests WHERE outcome <> 'REJECTED'
