WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), gaps AS (
    SELECT loan_id, column_name, x IS NULL AS is_missing FROM numbers
    UNION ALL
    SELECT loan_id, unnest(['bad', 'reason', 'job']), unnest([bad IS NULL, reason IS NULL, job IS NULL]) FROM loans
), patterns AS (
    SELECT coalesce(list(column_name ORDER BY column_name) FILTER (is_missing), []) AS missing_columns
    FROM gaps GROUP BY loan_id
)
SELECT missing_columns, count(*) AS loan_count, count(*) / (SELECT count(*) FROM loans) AS share
FROM patterns GROUP BY missing_columns
