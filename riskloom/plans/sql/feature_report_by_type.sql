WITH grouped AS (
    SELECT *, if(type IN ('TRANSFER', 'CASH_OUT', 'PAYMENT', 'CASH_IN', 'DEBIT'), type, 'OTHER') AS kind,
           CASE isFraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legitimate' ELSE 'unlabelled' END AS verdict
    FROM scored_silver JOIN featured USING (source, row_id)
)
SELECT coalesce(kind, 'ALL') AS type_group, coalesce(verdict, 'ALL') AS label_group, count(*) AS row_count,
       count(*) FILTER (score > 0.5) AS alerts, count(*) FILTER (is_account_empty = 1) AS empty_accounts,
       count(*) FILTER (is_error_destiny_suspicious = 1) AS suspicious_destinations,
       list_sort(list(errorBalanceOrig))[(count(errorBalanceOrig) + 1) // 2] AS median_error_orig,
       list_sort(list(errorBalanceDest))[(count(errorBalanceDest) + 1) // 2] AS median_error_dest
FROM grouped
GROUP BY CUBE (kind, verdict)
HAVING row_count > 0
