WITH readings AS (
    SELECT reading_id, station_wban, observed_at,
           if(temperature IN (999, -999, 9999, -9999), NULL, temperature) AS temperature,
           if(dew_point IN (999, -999, 9999, -9999), NULL, dew_point) AS dew_point
    FROM weather_readings
), pairs AS (
    SELECT temperature::BIGINT AS t, dew_point::BIGINT AS d FROM readings WHERE t IS NOT NULL AND d IS NOT NULL
), bounds AS (
    SELECT min(t) AS t0, max(t) - min(t) AS t_span, min(d) AS d0, max(d) - min(d) AS d_span
    FROM pairs HAVING count(*) > 0
), counted AS (
    SELECT if(t_span = 0, 0, least(10 * (t - t0) // t_span, 9)) AS i,
           if(d_span = 0, 0, least(10 * (d - d0) // d_span, 9)) AS j, count(*) AS n
    FROM pairs, bounds GROUP BY ALL
)
SELECT i::INT AS temperature_bin, j::INT AS dew_point_bin, (10 * t0 + i * t_span) / 10 AS temperature_from,
       (10 * d0 + j * d_span) / 10 AS dew_point_from, coalesce(n, 0) AS readings,
       sum(coalesce(n, 0)) OVER (PARTITION BY i)::BIGINT AS temperature_readings,
       sum(coalesce(n, 0)) OVER (PARTITION BY j)::BIGINT AS dew_point_readings
FROM (FROM bounds, range(10) AS across(i), range(10) AS down(j)) LEFT JOIN counted USING (i, j)
