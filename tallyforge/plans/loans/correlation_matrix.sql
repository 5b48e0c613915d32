WITH names AS (
    SELECT unnest(['loan_amount', 'mortdue', 'home_value', 'yoj', 'derog', 'delinq', 'clage', 'ninq', 'clno',
                   'debtinc']) AS column_name
), numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
    UNION ALL BY NAME FROM names
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
           if(b.x IS NULL, NULL, a.x) AS u, if(a.x IS NULL, NULL, b.x) AS v
    FROM numbers AS a JOIN numbers AS b ON a.loan_id IS NOT DISTINCT FROM b.loan_id AND a.column_name < b.column_name
)
SELECT column_a, column_b, count(u) AS pair_count, covar_samp(u, v) AS covariance,
       CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS correlation,
       coalesce(abs(correlation) > 0.5, false) AS is_strong
FROM pairs GROUP BY column_a, column_b
