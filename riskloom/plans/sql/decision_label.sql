SELECT request_id, if(is_risky, rounded, 0) AS probability, if(is_risky, (rounded > 0.5)::INT, NULL) AS prediction,
       if(outcome = 'FRAUD', 'FRAUD', 'NOT FRAUD') AS decision
FROM judged_requests WHERE outcome <> 'REJECTED'
