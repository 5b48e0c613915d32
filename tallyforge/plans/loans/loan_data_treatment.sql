WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), treated AS (
    SELECT *, quantile_cont(x, 0.25) OVER own AS q1, quantile_cont(x, 0.75) OVER own AS q3,
           CASE WHEN x IS NULL THEN coalesce(median(x) OVER own, 0)
                ELSE least(greatest(x, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1)) END AS y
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
       coalesce(max(loans.reason), (
           SELECT reason FROM loans WHERE reason IS NOT NULL GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1
       ), 'unknown') AS reason,
       coalesce(max(loans.job), (
           SELECT job FROM loans WHERE job IS NOT NULL GROUP BY job ORDER BY count(*) DESC, job LIMIT 1
       ), 'unknown') AS job,
       list_sort(list_concat(
           list(column_name) FILTER (x IS NULL),
           if(max(loans.reason) IS NULL, ['reason'], []),
           if(max(loans.job) IS NULL, ['job'], [])
       )) AS missing_columns
FROM treated JOIN loans USING (loan_id) GROUP BY loan_id
