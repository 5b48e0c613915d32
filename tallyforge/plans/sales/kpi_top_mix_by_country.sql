WITH kept AS (
    SELECT c_nationkey AS country, c_mktsegment AS segment, o_orderpriority AS channel,
           o_orderdate::DATE + ((8 - isodow(o_orderdate)) % 7)::INT AS monday
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE country IS NOT NULL AND segment IS NOT NULL AND channel IS NOT NULL
), leaders AS (
    SELECT country, segment, channel, count(*) AS order_count,
           sum(count(*)) OVER (PARTITION BY country)::BIGINT AS country_orders
    FROM kept GROUP BY country, segment, channel
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY order_count DESC, segment, channel) = 1
), peaks AS (
    SELECT country, segment, channel, monday AS peak_week, count(*) AS peak_orders
    FROM kept WHERE monday IS NOT NULL GROUP BY country, segment, channel, monday
    QUALIFY row_number() OVER (PARTITION BY country, segment, channel ORDER BY peak_orders DESC, monday) = 1
)
SELECT * FROM leaders LEFT JOIN peaks USING (country, segment, channel)
