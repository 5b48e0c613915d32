WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), used AS (
    SELECT *, loan_id % 5 = 0 AS is_test FROM numbers WHERE bad IN (0, 1)
    QUALIFY count(x) OVER (PARTITION BY loan_id) = 10
), model AS (
    SELECT bad AS class, column_name, count(*) AS n, avg(x) AS centre,
           var_pop(x) + 1e-9 * (
               SELECT max(v) FROM (SELECT var_pop(x) AS v FROM used WHERE NOT is_test GROUP BY column_name)
           ) AS spread
    FROM used WHERE NOT is_test GROUP BY bad, column_name
)
SELECT loan_id, is_test,
       sum((2 * class - 1) * (ln(n) / 10 - ln(spread) / 2 - (x - centre) ** 2 / (2 * spread))) AS log_odds,
       (log_odds > 0)::INT AS predicted
FROM used JOIN model USING (column_name)
WHERE spread > 0
GROUP BY loan_id, is_test HAVING count(*) = 20
