WITH flagged AS (
    SELECT bad AS a,
           coalesce((isfinite(delinq) AND delinq >= 1) OR (isfinite(debtinc) AND debtinc > 44), false)::INT AS p
    FROM loans WHERE bad IN (0, 1)
), overall AS (
    SELECT avg((a = p)::INT) AS agreed, avg(a) * avg(p) + avg(1 - a) * avg(1 - p) AS chance FROM flagged
), cells AS (
    SELECT actual, predicted,
           (SELECT count(*) FROM flagged WHERE a = actual AND p = predicted) AS loan_count,
           (SELECT count(*) FROM flagged WHERE a = actual) AS members,
           (SELECT count(*) FROM flagged WHERE p = actual) AS claimed,
           (SELECT count(*) FROM flagged WHERE a = actual AND p = actual) AS hits
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS grid(actual, predicted)
)
SELECT actual, predicted, loan_count, coalesce(loan_count / nullif(members, 0), 0) AS row_share,
       coalesce(hits / nullif(claimed, 0), 0) AS precision_score,
       coalesce(hits / nullif(members, 0), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score,
       coalesce(agreed, 0) AS accuracy, coalesce((agreed - chance) / nullif(1 - chance, 0), 0) AS kappa
FROM cells, overall
