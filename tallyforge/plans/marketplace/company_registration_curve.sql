WITH days AS (
    SELECT calendar_day,
           (SELECT count(*) FROM companies WHERE registered_at::DATE = calendar_day) AS registrations,
           (SELECT count(*) FROM companies WHERE deleted_at::DATE = calendar_day) AS deletions
    FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2023-03-05', INTERVAL 1 DAY))::DATE AS calendar_day)
)
SELECT *,
       sum(registrations) OVER so_far::BIGINT AS total_registrations,
       sum(deletions) OVER so_far::BIGINT AS total_deletions,
       sum(registrations - deletions) OVER so_far::BIGINT AS net_companies
FROM days
WINDOW so_far AS (ORDER BY calendar_day)
