WITH booked AS (SELECT customer_id FROM bookings), mailed AS (SELECT customer_id FROM campaign_emails), audiences AS (
    SELECT *, 'both' AS audience FROM (FROM booked INTERSECT FROM mailed)
    UNION ALL SELECT *, 'booked_only' FROM (FROM booked EXCEPT FROM mailed)
    UNION ALL SELECT *, 'mailed_only' FROM (FROM mailed EXCEPT FROM booked)
)
SELECT *, count(*) OVER (PARTITION BY audience) AS audience_size,
       bool_and(audience <> 'booked_only') OVER () AS all_bookers_mailed
FROM audiences WHERE customer_id IS NOT NULL
