WITH cells AS (
    SELECT lob, year_month, measure_name, CASE WHEN isfinite(measure_value) THEN measure_value END AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1
), months AS (
    SELECT lob, year_month,
           max(amount) FILTER (measure_name = 'Total Revenue') AS total_revenue,
           max(amount) FILTER (measure_name = 'New Business Revenue') AS new_business_revenue,
           max(amount) FILTER (measure_name = 'Cancellation Revenue') AS cancellation_revenue
    FROM cells GROUP BY ALL HAVING total_revenue IS NOT NULL
)
SELECT now.lob, now.year_month, earlier.total_revenue AS py_total_revenue,
       (now.total_revenue - py_total_revenue) / nullif(py_total_revenue, 0) AS revenue_growth,
       now.new_business_revenue / nullif(py_total_revenue, 0) AS sales_velocity,
       now.total_revenue - (now.cancellation_revenue + now.new_business_revenue) AS rate_commission,
       (rate_commission - py_total_revenue) / nullif(rate_commission, 0) AS rate_commission_share
FROM months AS now LEFT JOIN months AS earlier ON earlier.lob = now.lob AND earlier.year_month = now.year_month - 100
