SELECT job, count(*) AS loan_count, count(*) FILTER (bad = 1) AS defaults, avg(yoj) FILTER (isfinite(yoj)) AS mean_yoj,
       avg(loan_amount) FILTER (isfinite(loan_amount)) AS mean_loan_amount
FROM loans WHERE job IS NOT NULL GROUP BY job
