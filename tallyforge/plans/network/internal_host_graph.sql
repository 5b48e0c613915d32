WITH edges AS (
    SELECT least(src_ip, dst_ip) AS host_a, greatest(src_ip, dst_ip) AS host_b, count(*) AS packet_count,
           sum(frame_bytes)::BIGINT AS byte_count, list(DISTINCT coalesce(protocol, '')) AS used
    FROM packets WHERE starts_with(src_ip, '10.') AND dst_ip IS NOT NULL GROUP BY ALL
), degrees AS (
    SELECT host, count(*) AS links
    FROM (SELECT host_a AS host FROM edges UNION ALL SELECT host_b FROM edges WHERE host_a <> host_b)
    GROUP BY host
)
SELECT host_a, host_b, packet_count, byte_count, a.links AS degree_a, b.links AS degree_b,
       'TCP' IN used AS uses_tcp, 'HTTP' IN used AS uses_http, 'DNS' IN used AS uses_dns, 'SMB2' IN used AS uses_smb2
FROM edges JOIN degrees AS a ON a.host = host_a JOIN degrees AS b ON b.host = host_b
