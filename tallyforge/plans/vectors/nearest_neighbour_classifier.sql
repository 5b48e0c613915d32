WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), scaled AS (
    SELECT vec_id, label, list(z ORDER BY i) AS v
    FROM (
        SELECT vec_id, label, i, coalesce((v[i] - avg(v[i]) OVER own) / nullif(stddev_pop(v[i]) OVER own, 0), 0) AS z
        FROM vectors, range(1, 65) AS axes(i) WHERE label IS NOT NULL
        WINDOW own AS (PARTITION BY vec_id % 5 = 0, i)
    )
    GROUP BY ALL
), nearest AS (
    SELECT asked.vec_id, asked.label, known.label AS voted,
           row_number() OVER (
               PARTITION BY asked.vec_id ORDER BY list_distance(asked.v, known.v), known.label, known.vec_id
           ) AS place
    FROM scaled AS asked, scaled AS known WHERE asked.vec_id % 5 = 0 AND known.vec_id % 5 <> 0
    QUALIFY place <= 8
), tally AS (
    SELECT vec_id, label, k::INT AS k, voted, count(*) AS votes
    FROM nearest JOIN range(1, 9) AS sizes(k) ON place <= k GROUP BY ALL
), decided AS (
    SELECT vec_id, k, min(voted) AS predicted, (min(voted) = min(label))::INT / count(*) AS credit
    FROM (FROM tally QUALIFY votes = max(votes) OVER (PARTITION BY vec_id, k)) GROUP BY vec_id, k
)
SELECT *, avg(credit) OVER (PARTITION BY k) AS accuracy FROM decided
