WITH adverts AS (
    SELECT listing_id, doc,
           CASE WHEN json_type(doc, '$.reviews') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.reviews' AS BIGINT) END AS reviews
    FROM (SELECT listing_id, try_cast(details AS JSON) AS doc FROM car_listings)
    WHERE json_type(doc) = 'OBJECT'
), named AS (
    SELECT DISTINCT trim(unnest(string_split(doc ->> '$.features', ';')), ' ') AS feature, listing_id, reviews
    FROM adverts WHERE json_type(doc, '$.features') = 'VARCHAR'
)
SELECT feature, row_number() OVER (PARTITION BY feature ORDER BY reviews DESC NULLS LAST, listing_id)::INT AS place,
       listing_id, reviews, count(*) OVER (PARTITION BY feature) AS feature_listings
FROM named WHERE feature <> ''
QUALIFY place <= 3
