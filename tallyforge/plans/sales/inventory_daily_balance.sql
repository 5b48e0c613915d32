WITH days AS (
    SELECT l_suppkey AS location_id, p_type AS item,
           l_shipdate::DATE + CASE WHEN l_returnflag = 'R' AND l_suppkey % 3 <> 0 THEN 1 ELSE 2 END AS inventory_date,
           sum(CASE WHEN l_returnflag = 'R' THEN l_quantity ELSE -l_quantity END) AS net_change
    FROM lineitem JOIN part ON l_partkey = p_partkey
    WHERE l_suppkey IS NOT NULL AND p_type IS NOT NULL AND l_shipdate IS NOT NULL AND isfinite(l_quantity)
    GROUP BY ALL
)
SELECT *, 500 + sum(net_change) OVER (PARTITION BY location_id, item ORDER BY inventory_date) AS closing_stock
FROM days
