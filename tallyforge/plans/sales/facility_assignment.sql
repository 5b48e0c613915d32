WITH centres AS (
    SELECT s_suppkey AS centre_id, 40 * s_nationkey AS x, floor(s_acctbal / 10) AS y
    FROM supplier WHERE s_nationkey IS NOT NULL AND isfinite(s_acctbal)
), places AS (
    SELECT c_custkey, 40 * c_nationkey AS x, floor(c_acctbal / 10) AS y,
           (SELECT count(*) FROM orders WHERE o_custkey = c_custkey) AS ordered
    FROM customer WHERE c_nationkey IS NOT NULL AND isfinite(c_acctbal)
), served AS (
    SELECT centre_id, ordered, sqrt((centres.x - places.x) ** 2 + (centres.y - places.y) ** 2) AS distance
    FROM places, centres
    QUALIFY row_number() OVER (PARTITION BY c_custkey ORDER BY distance, centre_id) = 1
), loads AS (
    SELECT centre_id, count(ordered) AS regions, coalesce(sum(ordered), 0)::BIGINT AS demand,
           coalesce(sum(ordered * distance * 0.5), 0) AS travel_cost
    FROM centres LEFT JOIN served USING (centre_id) GROUP BY centre_id
)
SELECT *, demand > 2 * avg(demand) OVER () AS over_capacity FROM loads
