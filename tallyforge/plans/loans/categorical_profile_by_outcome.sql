WITH counted AS (
    SELECT bad, column_name, category, count(*) AS n
    FROM loans UNPIVOT (category FOR column_name IN (reason, job))
    WHERE bad IN (0, 1) GROUP BY ALL
)
SELECT bad, column_name, sum(n)::BIGINT AS value_count, count(*) AS distinct_values,
       first(category ORDER BY n DESC, category) AS mode_value, max(n) AS mode_count
FROM counted GROUP BY ALL
