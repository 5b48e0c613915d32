WITH cells AS (
    SELECT lob, year_month, measure_name, CASE WHEN isfinite(measure_value) THEN measure_value END AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1
), months AS (
    SELECT lob, year_month,
           max(amount) FILTER (measure_name = 'Total Revenue') AS total_revenue,
           max(amount) FILTER (measure_name = 'New Business Revenue') AS new_business_revenue,
           max(amount) FILTER (measure_name = 'Retention Rate') AS retention_rate,
           max(amount) FILTER (measure_name = 'Cancellation Rate') AS cancellation_rate
    FROM cells GROUP BY ALL HAVING total_revenue IS NOT NULL
), lines AS (
    SELECT lob, avg(cancellation_rate) FILTER (is_recent) AS c, avg(retention_rate) FILTER (is_recent) AS r,
           sum(new_business_revenue) FILTER (is_recent) AS n,
           sum(new_business_revenue) FILTER (year_month BETWEEN 202001 AND 202012) AS p
    FROM (SELECT *, year_month BETWEEN 202007 AND 202106 AS is_recent FROM months)
    GROUP BY lob HAVING bool_or(is_recent)
)
SELECT lob,
       coalesce(round(100 * (0.12 - c), 9), 0) AS cancellation_rate_change,
       coalesce(round(100 * (0.88 - r), 9), 0) AS retention_rate_change,
       coalesce(round(100 * (0.12 - c) / nullif(c, 0), 9), 0) AS cancellation_revenue_change,
       coalesce(round(100 * (1.15 * p - n) / nullif(p, 0), 9), 0) AS new_business_change
FROM lines
