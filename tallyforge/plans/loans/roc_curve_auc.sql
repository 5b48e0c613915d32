WITH scored AS (
    SELECT bad, debtinc AS score FROM loans WHERE bad IN (0, 1) AND isfinite(debtinc)
)
SELECT DISTINCT score AS threshold,
       sum(bad) OVER (ORDER BY score DESC)::BIGINT AS true_positives,
       sum(1 - bad) OVER (ORDER BY score DESC)::BIGINT AS false_positives,
       true_positives / nullif(sum(bad) OVER (), 0) AS tpr,
       false_positives / nullif(sum(1 - bad) OVER (), 0) AS fpr,
       (SELECT avg((1 + sign(p.score - n.score)) / 2) FROM scored AS p, scored AS n WHERE p.bad > n.bad) AS auc
FROM scored
