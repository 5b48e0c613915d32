WITH dated AS (
    SELECT *, o_orderdate::DATE AS d FROM orders WHERE o_orderdate IS NOT NULL
), days AS (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM dated
), calendar AS (
    SELECT d, unnest(['day', 'week_mon', 'week_sun', 'month']) AS grain,
           unnest([d, d + ((8 - isodow(d)) % 7)::INT, d + (7 - isodow(d))::INT, last_day(d)]) AS period_end
    FROM days
), periods AS (
    SELECT grain, period_end, count(o_orderkey) AS order_count, count(DISTINCT o_custkey) AS customers,
           coalesce(sum(o_totalprice) FILTER (isfinite(o_totalprice)), 0) AS revenue
    FROM calendar LEFT JOIN dated USING (d)
    GROUP BY grain, period_end HAVING grain <> 'day' OR order_count > 0
)
SELECT *,
       row_number() OVER (PARTITION BY grain ORDER BY round(100 * revenue) DESC, period_end) = 1 AS is_highest,
       row_number() OVER (PARTITION BY grain ORDER BY round(100 * revenue), period_end) = 1 AS is_lowest
FROM periods
