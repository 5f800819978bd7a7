WITH cells AS (
    SELECT *, if(column_name IN ('type', 'nameOrig', 'nameDest'), NULL, try_cast(text AS DOUBLE)) AS number
    FROM (SELECT COLUMNS(* EXCLUDE (row_id))::VARCHAR FROM daily_transactions)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (file_name))))
)
SELECT file_name, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(DISTINCT text) FILTER (number IS NULL) + count(DISTINCT number) FILTER (NOT isnan(number))
           AS distinct_values,
       min(number) FILTER (NOT isnan(number)) AS min_value, max(number) FILTER (NOT isnan(number)) AS max_value
FROM cells
GROUP BY ALL
