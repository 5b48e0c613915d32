WITH cells AS (
    SELECT lob, year_month, measure_name, CASE WHEN isfinite(measure_value) THEN measure_value END AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1
), series AS (
    SELECT lob, year_month, amount AS y, row_number() OVER (PARTITION BY lob ORDER BY year_month) AS t,
           count(*) OVER (PARTITION BY lob) AS n
    FROM cells WHERE measure_name = 'Total Revenue' AND amount IS NOT NULL
), trended AS (
    SELECT *, CASE WHEN t > 6 AND t <= n - 6 THEN (
        SELECT sum(near.y / CASE WHEN abs(near.t - series.t) = 6 THEN 24 ELSE 12 END)
        FROM series AS near WHERE near.lob = series.lob AND abs(near.t - series.t) <= 6
    ) END AS trend
    FROM series WHERE n >= 24
), phases AS (
    SELECT lob, t % 12 AS phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY lob) AS seasonal
    FROM trended GROUP BY lob, phase
)
SELECT trended.lob, year_month, y AS revenue, trend, seasonal, y - trend - seasonal AS remainder
FROM trended JOIN phases ON phases.lob = trended.lob AND phase = t % 12
