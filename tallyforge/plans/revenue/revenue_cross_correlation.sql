WITH cells AS (
    SELECT lob, year_month, measure_name, CASE WHEN isfinite(measure_value) THEN measure_value END AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1
), series AS (
    SELECT lob, year_month, amount AS y, row_number() OVER (PARTITION BY lob ORDER BY year_month) AS t,
           count(*) OVER (PARTITION BY lob) AS n
    FROM cells WHERE measure_name = 'Total Revenue' AND amount IS NOT NULL
), pairs AS (
    SELECT cells.lob, measure_name, cells.year_month, amount AS x, ahead.y
    FROM cells JOIN series USING (lob, year_month)
    JOIN series AS ahead ON ahead.lob = series.lob AND ahead.t = series.t + 12
    WHERE series.t <= series.n - 24 AND amount IS NOT NULL
      AND measure_name IN ('Total Revenue', 'New Business Revenue', 'Cancellation Revenue', 'Renewal Rate',
                           'Retention Rate', 'Cancellation Rate')
), scored AS (
    SELECT lob, measure_name, row_number() OVER (own ORDER BY year_month) AS t, count(*) OVER own AS n,
           (x - avg(x) OVER own) / stddev_pop(x) OVER own AS zx, (y - avg(y) OVER own) / stddev_pop(y) OVER own AS zy
    FROM pairs
    WINDOW own AS (PARTITION BY lob, measure_name)
    QUALIFY n >= 3 AND min(x) OVER own < max(x) OVER own AND min(y) OVER own < max(y) OVER own
)
SELECT lob, measure_name, (later.t - now.t)::INT AS lag_months, sum(later.zy * now.zx / now.n) AS ccf,
       2 / sqrt(max(now.n)) AS bound
FROM scored AS now JOIN scored AS later USING (lob, measure_name)
WHERE later.t - now.t BETWEEN 0 AND 35
GROUP BY ALL
