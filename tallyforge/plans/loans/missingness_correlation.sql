WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), gaps AS (
    SELECT loan_id, column_name, x IS NULL AS is_missing FROM numbers
    UNION ALL
    SELECT loan_id, unnest(['bad', 'reason', 'job']), unnest([bad IS NULL, reason IS NULL, job IS NULL]) FROM loans
)
SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) FILTER (a.is_missing) AS missing_a,
       count(*) FILTER (b.is_missing) AS missing_b, count(*) FILTER (a.is_missing AND b.is_missing) AS missing_both,
       corr(a.is_missing::INT, b.is_missing::INT) AS correlation
FROM gaps AS a JOIN gaps AS b ON a.loan_id = b.loan_id AND a.column_name < b.column_name
GROUP BY column_a, column_b
HAVING missing_a BETWEEN 1 AND count(*) - 1 AND missing_b BETWEEN 1 AND count(*) - 1
