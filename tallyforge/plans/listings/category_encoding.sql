WITH firsts AS (
    SELECT listing_id, model, website, list_sort(list(DISTINCT website) OVER ()) AS websites,
           CASE WHEN model IS NOT NULL THEN min(listing_id) OVER (PARTITION BY model) END AS first_of_model,
           CASE WHEN link IS NOT NULL THEN min(listing_id) OVER (PARTITION BY link) END AS first_of_link
    FROM car_listings
)
SELECT listing_id,
       if(model IS NULL, 0, dense_rank() OVER (ORDER BY first_of_model NULLS LAST)) - 1 AS model_first_seen,
       if(model IS NULL, 0, dense_rank() OVER (ORDER BY model NULLS LAST)) - 1 AS model_sorted,
       if(first_of_link IS NULL, 0, dense_rank() OVER (ORDER BY first_of_link NULLS LAST)) - 1 AS link_first_seen,
       [(other = website)::INT FOR other IN websites] AS website_indicators
FROM firsts
