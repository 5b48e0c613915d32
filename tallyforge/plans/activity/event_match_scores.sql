WITH RECURSIVE recordings AS (
    SELECT user_id,
           coalesce(list(ts ORDER BY ts) FILTER (event_type = 'click'), []) AS detected,
           coalesce(list(ts ORDER BY ts) FILTER (event_type = 'purchase'), []) AS annotated
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id
), sweep(user_id, d, a, matched) AS (
    SELECT user_id, 1, 1, 0::BIGINT FROM recordings
    UNION ALL
    SELECT user_id,
           d + (detected[d] <= annotated[a] + INTERVAL 3 HOUR)::INT,
           a + (annotated[a] <= detected[d] + INTERVAL 3 HOUR)::INT,
           matched + (detected[d] BETWEEN annotated[a] - INTERVAL 3 HOUR AND annotated[a] + INTERVAL 3 HOUR)::INT
    FROM sweep JOIN recordings USING (user_id)
    WHERE d <= len(detected) AND a <= len(annotated)
), scores AS (
    SELECT user_id, len(detected) AS detections, len(annotated) AS annotations, matches,
           coalesce(matches / nullif(detections, 0), 1) AS precision_score,
           coalesce(matches / nullif(annotations, 0), 1) AS recall_score,
           coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f_score
    FROM recordings JOIN (SELECT user_id, max(matched) AS matches FROM sweep GROUP BY user_id) USING (user_id)
)
SELECT *, avg(precision_score) OVER () AS mean_precision, avg(recall_score) OVER () AS mean_recall,
       avg(f_score) OVER () AS mean_f
FROM scores
