WITH numbers AS (
    SELECT loan_id, bad, job, column_name, CASE WHEN isfinite(stated) THEN stated END AS x
    FROM loans UNPIVOT INCLUDE NULLS (stated FOR column_name IN (COLUMNS(* EXCLUDE (loan_id, bad, reason, job))))
), grouped AS (
    FROM (SELECT unnest(['all', 'job=' || job]) AS group_name, column_name, x FROM numbers)
    WHERE group_name IS NOT NULL AND x IS NOT NULL
), placed AS (
    SELECT *, quantile_cont(x, 0.25) OVER own AS low, quantile_cont(x, 0.75) OVER own AS high,
           x BETWEEN low - 1.5 * (high - low) - 1e-6 AND high + 1.5 * (high - low) + 1e-6 AS is_inside,
           count(*) OVER (PARTITION BY group_name, column_name, x) AS copies
    FROM grouped WINDOW own AS (PARTITION BY group_name, column_name)
)
SELECT group_name, column_name, count(*) AS value_count, avg(x) AS mean_value, stddev_samp(x) AS std_value,
       min(x) AS min_value, min(low) AS q1, median(x) AS median_value, min(high) AS q3, max(x) AS max_value,
       first(x ORDER BY copies DESC, x) AS mode_value, min(x) FILTER (is_inside) AS whisker_low,
       max(x) FILTER (is_inside) AS whisker_high, count(*) FILTER (NOT is_inside) AS outliers
FROM placed GROUP BY ALL
