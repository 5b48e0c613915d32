WITH lines AS (
    SELECT CASE left(p_brand, 7)
               WHEN 'Brand#1' THEN 'Mix' WHEN 'Brand#2' THEN 'Rural' WHEN 'Brand#3' THEN 'Urban'
               WHEN 'Brand#4' THEN 'Urban' WHEN 'Brand#5' THEN 'Youth' ELSE 'Other' END AS family,
           coalesce(p_type, 'unknown') AS kind, l_quantity * p_retailprice AS worth
    FROM lineitem JOIN part ON l_partkey = p_partkey
)
SELECT (grouping(family) + grouping(kind))::INT AS level, coalesce(family, 'All') AS category,
       coalesce(kind, 'All') AS product_type, count(*) AS line_count,
       coalesce(sum(worth) FILTER (isfinite(worth)), 0) AS list_value
FROM lines GROUP BY ROLLUP (family, kind) HAVING count(*) > 0
