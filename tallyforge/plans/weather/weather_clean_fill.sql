WITH cells AS (
    SELECT reading_id, station_wban, observed_at, measure,
           if(stated IN (999, -999, 9999, -9999), NULL, stated)
               / if(measure IN ('wind_direction', 'sky_condition'), 1, 10) AS amount
    FROM weather_readings
    UNPIVOT INCLUDE NULLS (stated FOR measure IN (COLUMNS(* EXCLUDE (reading_id, station_wban, observed_at))))
), completed AS (
    SELECT *, coalesce(
        last_value(amount IGNORE NULLS) OVER (in_time ROWS UNBOUNDED PRECEDING),
        first_value(amount IGNORE NULLS) OVER (in_time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS filled
    FROM cells WINDOW in_time AS (PARTITION BY station_wban, measure ORDER BY observed_at, reading_id)
)
SELECT reading_id, station_wban, observed_at,
       max(filled) FILTER (measure = 'temperature') AS temperature,
       max(filled) FILTER (measure = 'dew_point') AS dew_point,
       max(filled) FILTER (measure = 'pressure') AS pressure,
       max(filled) FILTER (measure = 'wind_direction') AS wind_direction,
       max(filled) FILTER (measure = 'wind_speed') AS wind_speed,
       max(filled) FILTER (measure = 'sky_condition') AS sky_condition,
       max(filled) FILTER (measure = 'precipitation_1h') AS precipitation_1h,
       max(filled) FILTER (measure = 'precipitation_6h') AS precipitation_6h,
       (8 - count(amount))::INT AS missing_count
FROM completed GROUP BY ALL
