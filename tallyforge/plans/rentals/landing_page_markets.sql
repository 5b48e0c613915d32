WITH coded AS (
    SELECT *,
           lower(split_part(split_part(coalesce(landing_page, ''), '//', 2), '/', 2)) AS section,
           CASE WHEN dataset = 'analytics_main' AND event_date >= DATE '2023-03-27'
                THEN [known FOR known IN ['es', 'it', 'nl'] IF contains(section, known)][1]
                ELSE 'es' END AS code
    FROM web_analytics
)
SELECT event_date, dataset, landing_page, coalesce('cars.example/' || code, app_market) AS market,
       coalesce(code, app_language) AS page_language
FROM coded
