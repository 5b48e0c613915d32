WITH RECURSIVE keyed AS (
    SELECT *, epoch_us(captured_at) AS t, concat(src_ip, ' ', src_port) AS sender,
           dense_rank() OVER (ORDER BY capture, ip_protocol, list_sort([sender, concat(dst_ip, ' ', dst_port)])) AS talk
    FROM packets WHERE src_ip IS NOT NULL AND dst_ip IS NOT NULL
), ordered AS MATERIALIZED (
    SELECT *, row_number() OVER in_time AS n, t - lag(t) OVER in_time AS pause
    FROM keyed WINDOW in_time AS (PARTITION BY talk ORDER BY t, packet_id)
), openers(talk, n, t) AS (
    SELECT talk, n, t FROM ordered WHERE n = 1
    UNION ALL
    SELECT later.talk, min(later.n), min(later.t)
    FROM openers JOIN ordered AS later ON later.talk = openers.talk AND later.n > openers.n
    WHERE later.pause >= 120000000 OR later.t - openers.t >= 1800000000
    GROUP BY later.talk
), placed AS (
    SELECT ordered.*, openers.n AS opener
    FROM ordered ASOF JOIN openers ON ordered.talk = openers.talk AND ordered.n >= openers.n
), members AS (
    SELECT *, sender = first(sender) OVER (PARTITION BY talk, opener ORDER BY n) AS is_forward,
           CASE WHEN n > opener THEN pause / 1000 END AS gap
    FROM placed
)
SELECT arg_min(packet_id, n) AS flow_id, (min(capture) = 'malicious')::INT AS label,
       arg_min(src_ip, n) AS src_ip, first(src_port ORDER BY n) AS src_port,
       arg_min(dst_ip, n) AS dst_ip, first(dst_port ORDER BY n) AS dst_port, min(ip_protocol) AS ip_protocol,
       (max(t) - min(t)) / 1000 AS duration_ms, count(*) AS packet_count, sum(frame_bytes)::BIGINT AS byte_count,
       count(*) FILTER (is_forward) AS src2dst_packets, sum(frame_bytes) FILTER (is_forward)::BIGINT AS src2dst_bytes,
       min(frame_bytes) AS size_min, avg(frame_bytes) AS size_mean,
       coalesce(stddev_samp(frame_bytes), 0) AS size_std, max(frame_bytes) AS size_max,
       coalesce(min(gap), 0) AS gap_min, coalesce(avg(gap), 0) AS gap_mean,
       coalesce(stddev_samp(gap), 0) AS gap_std, coalesce(max(gap), 0) AS gap_max,
       count(*) FILTER (tcp_flags & 2 <> 0) AS syn, count(*) FILTER (tcp_flags & 16 <> 0) AS ack,
       count(*) FILTER (tcp_flags & 4 <> 0) AS rst, count(*) FILTER (tcp_flags & 1 <> 0) AS fin
FROM members GROUP BY talk, opener
