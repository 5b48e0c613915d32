WITH tokenised AS (
    SELECT doc_id, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tokens FROM documents
), terms AS (
    SELECT doc_id, unnest(tokens) AS term, 1 AS words FROM tokenised
    UNION ALL SELECT doc_id, unnest(tokens) || ' ' || unnest(tokens[2:]), 2 FROM tokenised
)
SELECT term, words, count(*) AS occurrences, count(DISTINCT doc_id) AS document_count
FROM terms WHERE term IS NOT NULL GROUP BY ALL
