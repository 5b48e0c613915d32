WITH calls AS (
    SELECT *, ts::DATE AS call_day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT user_id, call_day,
       row_number() OVER (
           PARTITION BY user_id, call_day ORDER BY ts DESC, event_id DESC, event_type DESC NULLS FIRST
       ) - 1 AS later_same_day,
       event_id,
       CASE WHEN event_type IS DISTINCT FROM 'error' THEN (
           SELECT count(*) FROM calls AS other WHERE other.user_id = this.user_id AND other.call_day = this.call_day + 1
       ) END AS next_day_calls,
       CASE WHEN event_type IS DISTINCT FROM 'error' THEN (
           SELECT count(*) FROM calls AS other WHERE other.user_id = this.user_id AND other.call_day = this.call_day + 2
       ) END AS second_day_calls
FROM calls AS this
