WITH real_companies AS (
    SELECT * FROM companies
    WHERE deleted_at IS NULL
      AND (company_name IS NULL OR (length(company_name) > 2 AND company_name NOT ILIKE '%delete%'))
), contents AS (
    SELECT DISTINCT product_id, entry.cas_number
    FROM (SELECT product_id, unnest(substances) AS entry FROM products)
    WHERE entry.cas_number IS NOT NULL
), market AS (
    SELECT cas_number, count(*) AS negotiated, sum(coalesce(number_of_offers, 0)) AS offers
    FROM (SELECT DISTINCT * FROM negotiations) JOIN contents USING (product_id)
    WHERE seller_id IN (SELECT company_id FROM real_companies WHERE verified AND is_house IS NOT TRUE)
    GROUP BY cas_number ORDER BY negotiated DESC, cas_number LIMIT 30
), portfolio AS (
    SELECT company_id, cas_number, count(DISTINCT product_name) AS named,
           sum(coalesce(number_of_requests, 0)) AS requested
    FROM products JOIN contents USING (product_id)
    WHERE deleted_at IS NULL AND is_house IS NOT TRUE
      AND company_id IN (SELECT company_id FROM companies WHERE number_of_products > 0)
    GROUP BY ALL
), totals AS (
    SELECT company_id, sum(named)::BIGINT AS product_count, sum(requested)::BIGINT AS request_count,
           sum(coalesce(negotiated, 0))::BIGINT AS market_requests, sum(coalesce(offers, 0))::BIGINT AS market_offers,
           sum(coalesce(negotiated, 1))::BIGINT AS chances, list(cas_number ORDER BY cas_number) AS cas_list
    FROM portfolio LEFT JOIN market USING (cas_number)
    GROUP BY company_id
), scores AS (
    SELECT company_id, product_count, request_count, market_requests, market_offers,
           round(request_count / nullif(product_count, 0)) AS requests_per_product,
           coalesce(round(100 * request_count / nullif(market_requests, 0)) / 100, -1) AS market_share,
           round(100 * market_offers / chances) / 100 AS offer_rate,
           cas_list
    FROM totals
)
SELECT * FROM scores
