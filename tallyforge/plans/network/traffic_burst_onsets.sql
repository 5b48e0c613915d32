WITH RECURSIVE cells AS (
    SELECT src_ip, protocol, epoch(date_trunc('minute', captured_at))::BIGINT // 60 AS m, sum(frame_bytes) AS bytes
    FROM packets WHERE src_ip IS NOT NULL AND protocol IS NOT NULL GROUP BY ALL
), rises AS (
    SELECT src_ip, m, sum(greatest(coalesce(now.bytes, 0) - coalesce(earlier.bytes, 0), 0))::BIGINT AS flux
    FROM cells AS now FULL JOIN (SELECT * REPLACE (m + 1 AS m) FROM cells) AS earlier USING (src_ip, protocol, m)
    GROUP BY ALL
), strong AS (
    FROM rises WHERE flux >= 0.5 + (
        SELECT sum(near.flux) / 3 FROM rises AS near WHERE near.src_ip = rises.src_ip AND abs(near.m - rises.m) <= 1
    )
), peaks AS MATERIALIZED (
    FROM strong WHERE NOT EXISTS (
        FROM strong AS near WHERE near.src_ip = strong.src_ip AND abs(near.m - strong.m) = 1 AND near.flux > strong.flux
    )
), retained(src_ip, m) AS (
    SELECT src_ip, min(m) FROM peaks GROUP BY src_ip
    UNION ALL
    SELECT src_ip, min(peaks.m) FROM retained JOIN peaks USING (src_ip) WHERE peaks.m > retained.m + 2 GROUP BY src_ip
)
SELECT src_ip, make_timestamp(m * 60000000) AS onset_minute, flux FROM retained JOIN peaks USING (src_ip, m)
