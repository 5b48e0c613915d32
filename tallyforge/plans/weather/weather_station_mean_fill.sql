WITH readings AS (
    SELECT reading_id, station_wban,
           if(temperature IN (999, -999, 9999, -9999), NULL, temperature / 10) AS temperature,
           if(dew_point IN (999, -999, 9999, -9999), NULL, dew_point / 10) AS dew_point,
           if(pressure IN (999, -999, 9999, -9999), NULL, pressure / 10) AS pressure,
           if(wind_speed IN (999, -999, 9999, -9999), NULL, wind_speed / 10) AS wind_speed
    FROM weather_readings
)
SELECT reading_id, station_wban,
       coalesce(temperature, avg(temperature) OVER station) AS temperature,
       coalesce(dew_point, avg(dew_point) OVER station) AS dew_point,
       coalesce(pressure, avg(pressure) OVER station) AS pressure,
       coalesce(wind_speed, avg(wind_speed) OVER station) AS wind_speed
FROM readings
WINDOW station AS (PARTITION BY station_wban)
