WITH cells AS (
    SELECT reading_id, station_wban, observed_at, measure,
           if(stated IN (999, -999, 9999, -9999), NULL, stated)
               / if(measure IN ('wind_direction', 'sky_condition'), 1, 10) AS amount
    FROM weather_readings
    UNPIVOT INCLUDE NULLS (stated FOR measure IN (COLUMNS(* EXCLUDE (reading_id, station_wban, observed_at))))
)
SELECT month(observed_at)::INT AS month_number, strftime(observed_at, '%b') AS month_name, measure,
       count(amount) AS readings, avg(amount) AS mean_value, min(amount) AS min_value, max(amount) AS max_value
FROM cells GROUP BY ALL
