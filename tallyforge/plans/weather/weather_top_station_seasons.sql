WITH readings AS (
    SELECT reading_id, station_wban, observed_at,
           if(temperature IN (999, -999, 9999, -9999), NULL, temperature) AS temperature
    FROM weather_readings
)
SELECT row_number() OVER (ORDER BY count(*) DESC, station_wban)::INT AS place, station_wban, count(*) AS readings,
       avg(temperature / 10) FILTER (month(observed_at) IN (12, 1, 2)) AS winter,
       avg(temperature / 10) FILTER (month(observed_at) IN (3, 4, 5)) AS spring,
       avg(temperature / 10) FILTER (month(observed_at) IN (6, 7, 8)) AS summer,
       avg(temperature / 10) FILTER (month(observed_at) IN (9, 10, 11)) AS fall
FROM readings GROUP BY station_wban
QUALIFY place <= 10
