WITH used AS (
    SELECT doc_id, lang, text, doc_id % 5 = 0 AS is_test FROM documents WHERE text IS NOT NULL AND lang IS NOT NULL
), tokens AS (
    SELECT doc_id, lang, is_test, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM used
), seen AS (
    SELECT lang AS class, term, count(*) AS n FROM tokens WHERE NOT is_test GROUP BY ALL
), classes AS (
    SELECT lang AS class, ln(count(*) / sum(count(*)) OVER ()) AS log_prior,
           (SELECT count(DISTINCT term) FROM seen)
               + (SELECT coalesce(sum(n), 0) FROM seen WHERE seen.class = lang) AS mass
    FROM used WHERE NOT is_test GROUP BY lang
), evidence AS (
    SELECT doc_id, class, sum(ln((coalesce(n, 0) + 1) / mass)) AS log_likelihood
    FROM (FROM tokens, classes WHERE term IN (SELECT term FROM seen)) LEFT JOIN seen USING (class, term)
    GROUP BY ALL
)
SELECT doc_id, is_test, class AS predicted, log_prior + coalesce(log_likelihood, 0) AS log_score
FROM (FROM used, classes) LEFT JOIN evidence USING (doc_id, class)
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY log_score DESC, class) = 1
