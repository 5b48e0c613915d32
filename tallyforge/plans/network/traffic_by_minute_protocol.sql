WITH cells AS (
    SELECT date_trunc('minute', captured_at) AS minute_start, coalesce(protocol, 'unknown') AS protocol,
           count(*) AS packet_count, sum(frame_bytes)::BIGINT AS byte_count
    FROM packets GROUP BY ALL
)
SELECT *, sum(packet_count) OVER (PARTITION BY minute_start)::BIGINT AS minute_packets,
       sum(byte_count) OVER (PARTITION BY minute_start)::BIGINT AS minute_bytes,
       sum(packet_count) OVER (PARTITION BY protocol)::BIGINT AS protocol_packets
FROM cells
