WITH parts AS (
    SELECT c_nationkey AS country, year(o_orderdate)::INT AS order_year, l_partkey,
           sum(l_extendedprice * (1 - l_discount)) AS sales, avg(l_extendedprice * (1 - l_discount)) AS average
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
    WHERE isfinite(l_extendedprice * (1 - l_discount))
      AND l_partkey IS NOT NULL AND c_nationkey IS NOT NULL AND o_orderdate IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year, sum(sales) OVER (PARTITION BY country, order_year) AS total_sales,
       l_partkey AS best_part, sales AS best_part_sales, average AS best_part_average
FROM parts
QUALIFY row_number() OVER (PARTITION BY country, order_year ORDER BY round(sales, 4) DESC, l_partkey) = 1
