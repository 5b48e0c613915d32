WITH weekly AS (
    SELECT o_orderpriority AS channel, o_orderdate::DATE + ((8 - isodow(o_orderdate)) % 7)::INT AS monday,
           sum(o_totalprice) AS revenue
    FROM orders WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice)
    GROUP BY ALL
), weeks AS (
    SELECT channel, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM weekly GROUP BY channel
), pairs AS (
    SELECT channel, monday, coalesce(revenue, 0) AS y, lag(y) OVER (PARTITION BY channel ORDER BY monday) AS x
    FROM weeks LEFT JOIN weekly USING (channel, monday)
    QUALIFY x IS NOT NULL
), lines AS (
    SELECT channel, regr_intercept(y, x) AS a, regr_slope(y, x) AS b
    FROM pairs GROUP BY channel HAVING count(*) >= 10 AND min(x) < max(x)
), fits AS (
    SELECT channel, a, b, sqrt(sum((y - a - b * x) ** 2) / (count(*) - 2)) AS s, max(monday) AS last_monday,
           arg_max(y, monday) AS last_y
    FROM pairs JOIN lines USING (channel) GROUP BY ALL
)
SELECT channel, step, last_monday + 7 * step AS week_end,
       a * list_sum([b ** j FOR j IN range(step)]) + b ** step * last_y AS forecast,
       1.96 * s * sqrt(list_sum([b ** (2 * j) FOR j IN range(step)])) AS margin
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step FROM fits)
