SELECT request_id, 'SUCCESS' AS status, if(outcome = 'FRAUD', 'FRAUD', 'NOT FRAUD') AS decision,
       if(is_risky, rounded, 0) AS probability, if(is_risky, (rounded > 0.5)::INT, NULL) AS prediction,
       if(is_risky, NULL, 'Tipo de transacción inherentemente segura según reglas de negocio') AS note
FROM judged_requests WHERE outcome <> 'REJECTED'
