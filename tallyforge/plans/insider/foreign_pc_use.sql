WITH logged AS (
    SELECT DISTINCT * FROM staff_activity
), assigned AS (
    SELECT DISTINCT user_name, pc FROM logged WHERE log_name = 'employee' AND user_name IS NOT NULL AND pc IS NOT NULL
), elsewhere AS (
    FROM logged ANTI JOIN assigned USING (user_name, pc)
    WHERE pc IS NOT NULL AND user_name IN (SELECT user_name FROM assigned)
)
SELECT user_name, pc, log_name, count(*) AS event_count, count(*) FILTER (activity = 'usb_insert') AS usb_inserts,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       (SELECT min(assigned.user_name) FROM assigned WHERE assigned.pc = elsewhere.pc) AS pc_owner
FROM elsewhere WHERE log_name IN ('login', 'usb')
GROUP BY user_name, pc, log_name
