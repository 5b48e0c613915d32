WITH logged AS (
    SELECT DISTINCT * FROM staff_activity
), assigned AS (
    SELECT DISTINCT user_name, pc FROM logged WHERE log_name = 'employee' AND user_name IS NOT NULL AND pc IS NOT NULL
), elsewhere AS (
    FROM logged ANTI JOIN assigned USING (user_name, pc)
    WHERE pc IS NOT NULL AND user_name IN (SELECT user_name FROM assigned)
), incidents AS (
    SELECT user_name AS suspect, pc AS used_pc, min(occurred_at)::DATE AS first_day, max(occurred_at)::DATE AS last_day
    FROM elsewhere WHERE log_name = 'usb' AND activity = 'usb_insert' GROUP BY ALL
), people AS (
    SELECT *, suspect AS person FROM incidents
    UNION SELECT incidents.*, user_name FROM incidents JOIN assigned ON pc = used_pc
)
SELECT suspect AS user_name, used_pc AS pc, if(log_name = 'file', 'file', 'self_mail') AS kind,
       if(log_name = 'file', filename, sender) AS item, count(*) AS event_count,
       count(*) FILTER (person = suspect) AS by_suspect
FROM people JOIN logged ON logged.user_name = person AND occurred_at::DATE BETWEEN first_day AND last_day
WHERE (log_name = 'file' AND filename IS NOT NULL) OR (log_name = 'email' AND sender = recipient AND person = suspect)
GROUP BY ALL
