WITH cars AS (
    SELECT brand, try_cast(regexp_extract(replace(mileage, ' ', ''), '^[0-9]+$') AS DOUBLE) AS driven,
           regexp_extract(replace(coe_left, ' ', ''), '^([0-9]{2}[A-Za-z]{3}[0-9]{2})(\(|$)', 1) AS registered,
           2023 - year(try_strptime(registered, '%d%b%y')) AS car_age
    FROM car_listings
)
SELECT brand, count(*) AS listings,
       avg(driven) FILTER (car_age <= 2) AS age_to_2, avg(driven) FILTER (car_age BETWEEN 3 AND 5) AS age_3_to_5,
       avg(driven) FILTER (car_age BETWEEN 6 AND 9) AS age_6_to_9, avg(driven) FILTER (car_age >= 10) AS age_from_10
FROM cars WHERE brand IS NOT NULL AND driven IS NOT NULL AND car_age IS NOT NULL
GROUP BY brand
