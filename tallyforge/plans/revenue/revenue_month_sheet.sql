WITH cells AS (
    SELECT lob, year_month, measure_name, measure_value AS amount
    FROM revenue_measures
    QUALIFY row_number() OVER (PARTITION BY lob, year_month, measure_name ORDER BY row_id) = 1 AND isfinite(amount)
)
SELECT lob, year_month // 100 AS "year", measure_name,
       max(amount) FILTER (year_month % 100 = 1) AS "jan",
       max(amount) FILTER (year_month % 100 = 2) AS "feb",
       max(amount) FILTER (year_month % 100 = 3) AS "mar",
       max(amount) FILTER (year_month % 100 = 4) AS "apr",
       max(amount) FILTER (year_month % 100 = 5) AS "may",
       max(amount) FILTER (year_month % 100 = 6) AS "jun",
       max(amount) FILTER (year_month % 100 = 7) AS "jul",
       max(amount) FILTER (year_month % 100 = 8) AS "aug",
       max(amount) FILTER (year_month % 100 = 9) AS "sep",
       max(amount) FILTER (year_month % 100 = 10) AS "oct",
       max(amount) FILTER (year_month % 100 = 11) AS "nov",
       max(amount) FILTER (year_month % 100 = 12) AS "dec",
       avg(amount) AS monthly_mean
FROM cells SEMI JOIN (FROM cells WHERE measure_name = 'Total Revenue') USING (lob, year_month)
WHERE measure_name IN ('Total Revenue', 'New Business Revenue', 'Cancellation Revenue', 'Renewal Rate',
                       'Retention Rate', 'Cancellation Rate')
GROUP BY ALL
