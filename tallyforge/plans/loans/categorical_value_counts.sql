WITH counted AS (
    SELECT column_name, category, count(*) AS loan_count
    FROM (SELECT reason, job, bad::TEXT AS bad FROM loans) UNPIVOT (category FOR column_name IN (reason, job, bad))
    GROUP BY ALL
)
SELECT *, loan_count / sum(loan_count) OVER own AS share, count(*) OVER own AS distinct_values,
       share * distinct_values AS balance, row_number() OVER (own ORDER BY loan_count DESC, category) = 1 AS is_mode
FROM counted WINDOW own AS (PARTITION BY column_name)
