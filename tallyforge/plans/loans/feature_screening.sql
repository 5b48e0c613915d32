WITH names AS (
    SELECT unnest(['loan_amount', 'mortdue', 'home_value', 'yoj', 'derog', 'delinq', 'clage', 'ninq', 'clno',
                   'debtinc']) AS column_name
), numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
    UNION ALL BY NAME FROM names
), figures AS (
    SELECT column_name, count(u) AS loan_count, var_pop(u) AS variance_value,
           CASE WHEN min(u) < max(u) AND min(v) < max(v) THEN corr(u, v) END AS target_correlation
    FROM (SELECT column_name, if(bad IS NULL, NULL, x) AS u, if(x IS NULL, NULL, bad) AS v FROM numbers)
    GROUP BY column_name
)
SELECT *, row_number() OVER (ORDER BY abs(target_correlation) DESC NULLS LAST, column_name)::INT AS place,
       coalesce(variance_value > 0.05 AND abs(target_correlation) > 0.21, false) AS is_selected
FROM figures
