WITH counted AS (
    SELECT lang, term, count(*) AS occurrences
    FROM (SELECT lang, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS term FROM documents)
    WHERE lang IS NOT NULL
      AND term NOT IN ('a', 'an', 'and', 'are', 'as', 'at', 'be', 'by', 'for', 'from', 'in', 'is', 'it', 'of', 'on',
                       'or', 'that', 'the', 'this', 'to', 'was', 'with')
    GROUP BY ALL
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY occurrences DESC, term)::INT AS place, term, occurrences
FROM counted QUALIFY place <= 10
