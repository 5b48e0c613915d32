WITH amounts AS (
    SELECT bad, loan_amount AS v FROM loans WHERE bad IS NOT NULL AND isfinite(loan_amount)
), spreads AS (
    SELECT bad, stddev_samp(v) * count(*) ** -0.2 AS h, min(v) AS low, max(v) AS high
    FROM amounts GROUP BY bad HAVING low < high
), grid AS (
    SELECT bad, h, i::INT AS grid_index, low - 3 * h + i * (high - low + 6 * h) / 199 AS amount
    FROM spreads, range(200) AS steps(i)
), curve AS (
    SELECT bad, grid_index, amount, avg(exp(-(((amount - v) / h) ** 2) / 2) / (h * sqrt(2 * pi()))) AS height
    FROM grid JOIN amounts USING (bad) GROUP BY ALL
)
SELECT bad, grid_index, amount, if(height < 1e-30, 0, height) AS density FROM curve
