WITH seen AS (
    SELECT o_custkey AS member_id, l_suppkey AS provider_id, l_shipdate::DATE AS visit_day,
           l_extendedprice / 10000 AS charge, coalesce(s_nationkey BETWEEN 0 AND 8, false) AS is_specialist
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
    WHERE isfinite(l_extendedprice)
)
SELECT member_id, provider_id, count(*) AS visits, min(visit_day) AS first_visit
FROM seen AS paid
WHERE is_specialist AND charge > 1 AND EXISTS (
    FROM seen AS cheap
    WHERE cheap.member_id = paid.member_id AND NOT cheap.is_specialist AND cheap.charge < 1
      AND abs(cheap.visit_day - paid.visit_day) <= 60
)
GROUP BY ALL
