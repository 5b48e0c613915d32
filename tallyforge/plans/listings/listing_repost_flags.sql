WITH adverts AS (
    SELECT listing_id, link,
           try_cast(regexp_extract(translate(price, ' $,', ''), '^[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS known
    FROM car_listings
)
SELECT listing_id, link IS NOT NULL AND row_number() OVER scrapes > 1 AS is_repost,
       if(is_repost, first(listing_id) OVER scrapes, listing_id) AS first_listing_id,
       CASE WHEN is_repost THEN known - first(known) OVER scrapes END AS price_change
FROM adverts
WINDOW scrapes AS (PARTITION BY link ORDER BY listing_id)
