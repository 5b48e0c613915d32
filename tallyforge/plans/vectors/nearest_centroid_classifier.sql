WITH vectors AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT label AS predicted, list(centre ORDER BY i) AS c
    FROM (SELECT label, i, avg(v[i]) AS centre FROM vectors, range(1, 65) AS axes(i) GROUP BY ALL)
    WHERE label IS NOT NULL GROUP BY label
), assigned AS (
    SELECT vec_id, label, predicted, list_distance(v, c) AS distance FROM vectors, centroids
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, predicted) = 1
)
SELECT vec_id, predicted, distance, avg((label = predicted)::INT) OVER () AS accuracy FROM assigned
