SELECT loan_id, column_name,
       (x - avg(x) OVER own) / coalesce(nullif(stddev_pop(x) OVER own, 0), 1) AS standard_value,
       (x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS minmax_value,
       (x - median(x) OVER own)
           / coalesce(nullif(quantile_cont(x, 0.75) OVER own - quantile_cont(x, 0.25) OVER own, 0), 1) AS robust_value,
       x / coalesce(nullif(sqrt(sum(x * x) OVER loan), 0), 1) AS unit_value,
       avg(x) OVER loan AS row_mean, max(x) OVER loan - min(x) OVER loan AS row_range
FROM loans UNPIVOT (x FOR column_name IN (loan_amount, mortdue, home_value))
WHERE isfinite(x)
WINDOW own AS (PARTITION BY column_name), loan AS (PARTITION BY loan_id)
