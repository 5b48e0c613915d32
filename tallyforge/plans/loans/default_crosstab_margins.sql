SELECT ['cell', 'job', 'reason', 'total'][grouping(loans.job, loans.reason) + 1] AS level,
       coalesce(loans.job, 'All') AS job, coalesce(loans.reason, 'All') AS reason,
       count(*) FILTER (bad = 0) AS repaid, count(*) FILTER (bad = 1) AS defaulted, count(*) AS loan_count,
       avg(bad) AS default_share
FROM loans WHERE loans.job IS NOT NULL AND loans.reason IS NOT NULL AND bad IN (0, 1)
GROUP BY CUBE (loans.job, loans.reason) HAVING count(*) > 0
