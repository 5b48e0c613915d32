WITH yearly AS (
    SELECT c_nationkey AS region_id, year(o_orderdate)::INT AS demand_year, count(*) AS demand
    FROM orders JOIN customer ON o_custkey = c_custkey
    WHERE c_nationkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY ALL
), lines AS (
    SELECT region_id, regr_intercept(demand, demand_year) AS a, regr_slope(demand, demand_year) AS b,
           max(demand_year) AS last_year
    FROM yearly GROUP BY region_id HAVING count(*) >= 2
), years AS (
    FROM yearly UNION ALL SELECT region_id, last_year + unnest([1, 2, 3]), NULL FROM lines
)
SELECT years.*, a + b * demand_year AS trend FROM years JOIN lines USING (region_id)
