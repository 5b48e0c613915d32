WITH cells AS (
    SELECT lob, year_month, measure_name, CASE WHEN isfinite(measure_value) THEN measure_value END AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1
), months AS (
    SELECT lob, year_month,
           max(amount) FILTER (measure_name = 'Total Revenue') AS total_revenue,
           max(amount) FILTER (measure_name = 'New Business Revenue') AS new_business_revenue,
           max(amount) FILTER (measure_name = 'Cancellation Revenue') AS cancellation_revenue,
           max(amount) FILTER (measure_name = 'Renewal Rate') AS renewal_rate,
           max(amount) FILTER (measure_name = 'Retention Rate') AS retention_rate,
           max(amount) FILTER (measure_name = 'Cancellation Rate') AS cancellation_rate
    FROM cells GROUP BY ALL HAVING total_revenue IS NOT NULL
)
SELECT lob, year_month,
       CASE WHEN starts_with(lob, 'CL') AND year_month IN (202003, 202004)
            THEN avg(total_revenue) FILTER (year_month // 100 = 2020) OVER line ELSE total_revenue END AS total_revenue,
       new_business_revenue, cancellation_revenue,
       CASE WHEN starts_with(lob, 'CL') AND year_month IN (202003, 202004, 202101)
            THEN avg(renewal_rate) OVER line ELSE renewal_rate END AS renewal_rate,
       CASE WHEN starts_with(lob, 'CL') AND year_month IN (202003, 202004, 202101)
            THEN avg(retention_rate) OVER line ELSE retention_rate END AS retention_rate,
       CASE WHEN starts_with(lob, 'CL') AND year_month IN (202003, 202004, 202101)
            THEN avg(cancellation_rate) OVER line ELSE cancellation_rate END AS cancellation_rate,
       lead(months.total_revenue, 12) OVER in_time AS total_revenue_12,
       lead(months.total_revenue, 18) OVER in_time AS total_revenue_18,
       lead(months.total_revenue, 24) OVER in_time AS total_revenue_24,
       lead(new_business_revenue, 12) OVER in_time AS new_business_revenue_12,
       lead(cancellation_revenue, 12) OVER in_time AS cancellation_revenue_12,
       CASE WHEN count(*) OVER line - row_number() OVER in_time < 12 THEN 'future'
            WHEN count(*) OVER line - row_number() OVER in_time < 24 THEN 'test' ELSE 'train' END AS split_12
FROM months
WINDOW line AS (PARTITION BY lob), in_time AS (PARTITION BY lob ORDER BY year_month)
