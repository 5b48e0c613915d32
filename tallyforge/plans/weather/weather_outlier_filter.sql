WITH readings AS (
    SELECT reading_id, station_wban, observed_at,
           if(temperature IN (999, -999, 9999, -9999), NULL, temperature) AS temperature,
           if(dew_point IN (999, -999, 9999, -9999), NULL, dew_point) AS dew_point,
           if(pressure IN (999, -999, 9999, -9999), NULL, pressure) AS pressure,
           if(wind_speed IN (999, -999, 9999, -9999), NULL, wind_speed) AS wind_speed
    FROM weather_readings
), after_temperature AS (
    FROM readings QUALIFY coalesce(temperature BETWEEN
        2.5 * quantile_cont(temperature, 0.25) OVER () - 1.5 * quantile_cont(temperature, 0.75) OVER () AND
        2.5 * quantile_cont(temperature, 0.75) OVER () - 1.5 * quantile_cont(temperature, 0.25) OVER (), true)
), after_dew_point AS (
    FROM after_temperature QUALIFY coalesce(dew_point BETWEEN
        2.5 * quantile_cont(dew_point, 0.25) OVER () - 1.5 * quantile_cont(dew_point, 0.75) OVER () AND
        2.5 * quantile_cont(dew_point, 0.75) OVER () - 1.5 * quantile_cont(dew_point, 0.25) OVER (), true)
), after_pressure AS (
    FROM after_dew_point QUALIFY coalesce(pressure BETWEEN
        2.5 * quantile_cont(pressure, 0.25) OVER () - 1.5 * quantile_cont(pressure, 0.75) OVER () AND
        2.5 * quantile_cont(pressure, 0.75) OVER () - 1.5 * quantile_cont(pressure, 0.25) OVER (), true)
), after_wind_speed AS (
    FROM after_pressure QUALIFY coalesce(wind_speed BETWEEN
        2.5 * quantile_cont(wind_speed, 0.25) OVER () - 1.5 * quantile_cont(wind_speed, 0.75) OVER () AND
        2.5 * quantile_cont(wind_speed, 0.75) OVER () - 1.5 * quantile_cont(wind_speed, 0.25) OVER (), true)
)
SELECT reading_id,
       coalesce(temperature BETWEEN
           2.5 * quantile_cont(temperature, 0.25) OVER () - 1.5 * quantile_cont(temperature, 0.75) OVER () AND
           2.5 * quantile_cont(temperature, 0.75) OVER () - 1.5 * quantile_cont(temperature, 0.25) OVER (), true)
       AND coalesce(dew_point BETWEEN
           2.5 * quantile_cont(dew_point, 0.25) OVER () - 1.5 * quantile_cont(dew_point, 0.75) OVER () AND
           2.5 * quantile_cont(dew_point, 0.75) OVER () - 1.5 * quantile_cont(dew_point, 0.25) OVER (), true)
       AND coalesce(pressure BETWEEN
           2.5 * quantile_cont(pressure, 0.25) OVER () - 1.5 * quantile_cont(pressure, 0.75) OVER () AND
           2.5 * quantile_cont(pressure, 0.75) OVER () - 1.5 * quantile_cont(pressure, 0.25) OVER (), true)
       AND coalesce(wind_speed BETWEEN
           2.5 * quantile_cont(wind_speed, 0.25) OVER () - 1.5 * quantile_cont(wind_speed, 0.75) OVER () AND
           2.5 * quantile_cont(wind_speed, 0.75) OVER () - 1.5 * quantile_cont(wind_speed, 0.25) OVER (), true)
           AS kept_joint,
       reading_id IN (SELECT reading_id FROM after_wind_speed) AS kept_sequential
FROM readings
