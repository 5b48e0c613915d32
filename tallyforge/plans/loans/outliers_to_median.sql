WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), treated AS (
    SELECT *, abs(x - median(x) OVER own) > 3 * stddev_samp(x) OVER own AS is_far,
           CASE WHEN is_far THEN median(x) OVER own ELSE x END AS y
    FROM numbers WINDOW own AS (PARTITION BY column_name)
)
SELECT loan_id,
       max(y) FILTER (column_name = 'loan_amount') AS loan_amount,
       max(y) FILTER (column_name = 'mortdue') AS mortdue,
       max(y) FILTER (column_name = 'home_value') AS home_value,
       max(y) FILTER (column_name = 'yoj') AS yoj,
       max(y) FILTER (column_name = 'derog') AS derog,
       max(y) FILTER (column_name = 'delinq') AS delinq,
       max(y) FILTER (column_name = 'clage') AS clage,
       max(y) FILTER (column_name = 'ninq') AS ninq,
       max(y) FILTER (column_name = 'clno') AS clno,
       max(y) FILTER (column_name = 'debtinc') AS debtinc,
       count(*) FILTER (is_far)::INT AS replaced_count
FROM treated GROUP BY loan_id
