WITH adverts AS (
    SELECT listing_id, doc,
           CASE WHEN json_type(doc, '$.reviews') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.reviews' AS BIGINT) END AS reviews
    FROM (SELECT listing_id, try_cast(details AS JSON) AS doc FROM car_listings)
    WHERE json_type(doc) = 'OBJECT'
), typed AS (
    SELECT listing_id, (doc ->> '$.tags.*')[1] AS body_type, reviews
    FROM adverts WHERE json_type(doc, '$.tags') = 'OBJECT'
)
SELECT row_number() OVER (ORDER BY reviews DESC NULLS LAST, listing_id)::INT AS place, *
FROM typed WHERE body_type IN ('Saloon', 'Estate', 'Van', 'Roadster')
QUALIFY place <= 150
