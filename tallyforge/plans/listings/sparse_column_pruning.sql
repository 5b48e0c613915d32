WITH names AS (
    SELECT unnest(['brand', 'model', 'website', 'price', 'mileage', 'owners', 'depreciation', 'coe_left', 'link',
                   'page_html', 'details']) AS column_name
), cells AS (
    FROM car_listings UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (listing_id))))
), counted AS (
    SELECT column_name, count(listing_id) - count(cell) AS null_count,
           100 * null_count / nullif(count(listing_id), 0) AS null_percent,
           count(*) FILTER (cell = 'none') AS none_count
    FROM names LEFT JOIN cells USING (column_name) GROUP BY column_name
)
SELECT *,
       CASE WHEN null_percent > 50 THEN 'sparse'
            WHEN none_count > 0 AND row_number() OVER (ORDER BY null_percent > 50, none_count DESC, column_name) <= 3
            THEN 'placeholder' ELSE 'keep' END AS verdict
FROM counted
