WITH adverts AS (
    SELECT listing_id, doc,
           CASE WHEN json_type(doc, '$.reviews') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.reviews' AS BIGINT) END AS reviews
    FROM (SELECT listing_id, try_cast(details AS JSON) AS doc FROM car_listings)
    WHERE json_type(doc) = 'OBJECT'
), texts AS (
    SELECT *, CASE WHEN json_type(doc, '$.views') = 'VARCHAR' THEN doc ->> '$.views' END AS viewed,
           CASE WHEN json_type(doc, '$.saves') = 'VARCHAR' THEN doc ->> '$.saves' END AS saved
    FROM adverts
), figures AS (
    SELECT listing_id,
           round(try_cast(regexp_extract(viewed, '^([0-9]+(\.[0-9]+)?)[kM]?$', 1) AS DECIMAL(28, 10))
                 * CASE right(viewed, 1) WHEN 'k' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END)::BIGINT AS views,
           try_cast(regexp_extract(replace(saved, ',', ''), '^([0-9]+)\+*$', 1) AS BIGINT) AS saves,
           reviews,
           CASE WHEN json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (doc ->> '$.rating')::DOUBLE END AS stated
    FROM texts
    WHERE viewed IS DISTINCT FROM 'Varies with device' AND saved IS DISTINCT FROM 'Varies with device'
)
SELECT listing_id, views, saves, reviews, coalesce(stated, round(avg(stated) OVER (), 2)) AS rating,
       stated IS NULL AS rating_filled
FROM figures WHERE (stated IS NULL AND reviews < 100 AND saves < 50000) IS NOT TRUE
