WITH real_companies AS (
    SELECT * FROM companies
    WHERE deleted_at IS NULL
      AND (company_name IS NULL OR (length(company_name) > 2 AND company_name NOT ILIKE '%delete%'))
), listed AS (
    SELECT DISTINCT product_id, number_of_requests, entry.cas_number, entry.substance_name
    FROM (
        SELECT product_id, number_of_requests, unnest(substances) AS entry
        FROM products
        WHERE is_active AND deleted_at IS NULL AND is_house IS NOT TRUE AND is_house_supplied IS NOT TRUE
          AND company_id IN (SELECT company_id FROM real_companies)
    )
    WHERE entry.cas_number IS NOT NULL
), leaders AS (
    SELECT row_number() OVER (ORDER BY total_requests DESC, cas_number, substance_name NULLS LAST)::INT AS place, *
    FROM (
        SELECT cas_number, substance_name, sum(coalesce(number_of_requests, 0))::BIGINT AS total_requests
        FROM listed GROUP BY ALL
    )
    QUALIFY place <= 30
), pairs AS (
    SELECT DISTINCT company_id, entry.cas_number, entry.substance_name
    FROM (
        SELECT company_id, unnest(CASE WHEN len(substances) > 0 THEN substances ELSE [NULL] END) AS entry
        FROM products
        WHERE is_house_supplied IS NOT TRUE
          AND company_id IN (SELECT company_id FROM real_companies WHERE is_house IS NOT TRUE)
    )
    WHERE entry.deleted_at IS NULL
), density AS (
    SELECT company_id,
           count(DISTINCT [pairs.cas_number, pairs.substance_name]) AS portfolio_size,
           count(place) AS top30_count,
           count(place) / count(*) AS product_density,
           avg(coalesce(total_requests, 0)) AS request_density
    FROM pairs LEFT JOIN leaders ON pairs.substance_name = leaders.substance_name
    GROUP BY company_id
)
SELECT * FROM density
