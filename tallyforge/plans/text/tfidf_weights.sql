WITH counted AS (
    SELECT doc_id, term, count(*) AS occurrences
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM documents)
    GROUP BY ALL
), weighted AS (
    SELECT *,
           occurrences * (ln((1 + (SELECT count(text) FROM documents)) / (1 + count(*) OVER (PARTITION BY term))) + 1)
               AS raw
    FROM counted
)
SELECT doc_id, term, occurrences, raw / sqrt(sum(raw * raw) OVER (PARTITION BY doc_id)) AS weight FROM weighted
