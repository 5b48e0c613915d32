SELECT hour(captured_at)::INT AS from_hour, src_ip AS from_host, hour(captured_at + INTERVAL 1 HOUR)::INT AS to_hour,
       dst_ip AS to_host, count(*) AS hops
FROM packets WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL GROUP BY ALL
