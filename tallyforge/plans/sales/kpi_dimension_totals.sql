WITH placed AS (
    SELECT c_nationkey::TEXT AS country, c_mktsegment AS segment, o_orderpriority AS channel,
           month(o_orderdate)::TEXT AS "month", o_custkey,
           CASE WHEN isfinite(o_totalprice) THEN o_totalprice END AS price
    FROM orders LEFT JOIN customer ON o_custkey = c_custkey
)
SELECT dimension, member, count(*) AS order_count, count(DISTINCT o_custkey) AS customers,
       coalesce(sum(price), 0) AS revenue, avg(price) AS mean_order, max(price) AS largest_order
FROM placed UNPIVOT (member FOR dimension IN (country, segment, channel, "month"))
GROUP BY ALL
