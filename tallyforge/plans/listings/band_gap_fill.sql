WITH adverts AS (
    SELECT listing_id, brand,
           try_cast(regexp_extract(translate(price, ' $,', ''), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS known
    FROM car_listings
), bands AS (
    SELECT brand, min(known) AS low, max(known) AS high, avg(known) AS middle FROM adverts GROUP BY brand
)
SELECT listing_id,
       coalesce(adverts.brand, (SELECT min(bands.brand) FROM bands WHERE known BETWEEN low AND high)) AS brand,
       coalesce(known, (SELECT middle FROM bands WHERE bands.brand = adverts.brand)) AS price,
       CASE WHEN known IS NULL THEN 'price' WHEN adverts.brand IS NULL THEN 'brand' ELSE 'nothing' END AS was_missing
FROM adverts WHERE known IS NOT NULL OR adverts.brand IS NOT NULL
