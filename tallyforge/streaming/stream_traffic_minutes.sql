SELECT capture, date_trunc('minute', captured_at) AS minute_start, count(*) AS packet_count,
       sum(frame_bytes)::BIGINT AS byte_count, max(frame_bytes) AS largest_frame
FROM packets GROUP BY ALL
