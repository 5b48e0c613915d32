SELECT email_id AS campaign_id, max(email_created)::DATE AS campaign_date, count(DISTINCT booking_id) AS bookings,
       count(*) AS emails_sent, count(DISTINCT email_open) AS emails_opened,
       count(DISTINCT email_click) AS emails_clicked, sum(ga_sessions)::BIGINT AS sessions,
       sum(ga_transactions)::BIGINT AS transactions,
       sum(ga_transactions) FILTER (ga_transactions > 0)::BIGINT AS bookings_with_transactions,
       sum(ga_transactions_revenue) AS transaction_value,
       sum(ga_transactions_revenue) FILTER (ga_transactions > 0) AS net_revenue
FROM campaign_emails JOIN bookings USING (customer_id) JOIN web_analytics ON ga_campaigns = email_id
WHERE NOT booking_is_cancelled
  AND (email_open::DATE - booking_creation::DATE <= 6 OR email_click::DATE - booking_creation::DATE <= 6)
GROUP BY email_id
