WITH cut AS (
    SELECT doc_id,
           [regexp_replace(piece, '^[[:space:]]+|[[:space:]]+$', '', 'g')
            FOR piece IN regexp_extract_all(text, '(?s).*?(?:[.!?][[:space:]]+|$)')
            IF regexp_matches(piece, '[^[:space:]]')] AS pieces
    FROM documents
)
SELECT doc_id, generate_subscripts(pieces, 1)::INT AS sentence_number, unnest(pieces) AS sentence FROM cut
