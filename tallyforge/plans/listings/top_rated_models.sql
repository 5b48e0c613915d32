WITH models AS (
    SELECT model, count(*) AS ratings, round(avg((doc ->> '$.rating')::DOUBLE), 9) AS mean_rating,
           avg(CASE WHEN json_type(doc, '$.reviews') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(doc ->> '$.reviews' AS BIGINT) END) AS mean_reviews
    FROM (SELECT model, try_cast(details AS JSON) AS doc FROM car_listings)
    WHERE model IS NOT NULL AND json_type(doc, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    GROUP BY model
)
SELECT row_number() OVER (ORDER BY mean_rating DESC, model)::INT AS place, * FROM models QUALIFY place <= 10
