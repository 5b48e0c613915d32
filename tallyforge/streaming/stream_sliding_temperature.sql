SELECT station_wban, observed_at::DATE - back::INT AS window_start, count(*) AS readings,
       sum(temperature) / (10 * count(*)) AS mean_temperature
FROM weather_readings, range(12) AS offsets(back)
WHERE temperature NOT IN (999, -999, 9999, -9999)
GROUP BY ALL
