SELECT reading_id, station_wban, pressure::BIGINT - lag(pressure) OVER recent AS difference,
       100 * difference / nullif(lag(pressure) OVER recent, 0) AS percent_change,
       CASE WHEN count(*) OVER recent = 12 THEN avg(pressure) OVER recent END AS rolling_mean,
       CASE WHEN count(*) OVER recent = 12 THEN stddev_samp(pressure) OVER recent END AS rolling_std
FROM weather_readings WHERE pressure NOT IN (999, -999, 9999, -9999)
WINDOW recent AS (PARTITION BY station_wban ORDER BY observed_at, reading_id ROWS 11 PRECEDING)
