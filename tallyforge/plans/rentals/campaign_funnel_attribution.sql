WITH sent AS (
    SELECT email_id, count(*) AS emails_sent, count(email_open) AS emails_opened, count(email_click) AS emails_clicked
    FROM (SELECT DISTINCT * FROM campaign_emails) GROUP BY email_id
), attributed AS (
    SELECT email_id, count(*) AS booked, sum(booking_price) AS paid
    FROM (
        SELECT DISTINCT email_id, booking_id, booking_price
        FROM campaign_emails JOIN bookings USING (customer_id)
        WHERE NOT booking_is_cancelled
          AND (booking_creation::DATE - email_open::DATE BETWEEN 0 AND 6
               OR booking_creation::DATE - email_click::DATE BETWEEN 0 AND 6)
    )
    GROUP BY email_id
), web AS (
    SELECT ga_campaigns AS email_id, sum(ga_sessions) AS visits, sum(ga_transactions) AS deals,
           sum(ga_transactions_revenue) AS earned
    FROM (SELECT DISTINCT * FROM web_analytics) GROUP BY ga_campaigns
)
SELECT email_id AS campaign_id, emails_sent, emails_opened, emails_clicked, coalesce(booked, 0) AS bookings,
       coalesce(paid, 0) AS booking_value, coalesce(visits, 0)::BIGINT AS sessions,
       coalesce(deals, 0)::BIGINT AS transactions, coalesce(earned, 0) AS transaction_value
FROM sent LEFT JOIN attributed USING (email_id) LEFT JOIN web USING (email_id)
