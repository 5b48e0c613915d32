SELECT isodow(observed_at) > 5 AS is_weekend, hour(observed_at)::INT AS hour_of_day,
       strftime(observed_at, '%H:00') AS clock_label, count(*) AS readings,
       avg(temperature / 10) AS mean_temperature, stddev_samp(temperature / 10) AS std_temperature
FROM weather_readings WHERE temperature NOT IN (999, -999, 9999, -9999)
GROUP BY ALL
