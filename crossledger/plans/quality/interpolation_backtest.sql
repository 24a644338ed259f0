-- The errors of estimating each observation from its neighbours.
-- uses: numbered_cells
SELECT indicator, CAST(p1 - p0 AS INTEGER) AS span, count(*) AS cells,
       sum(abs((v1 - v0) / (p1 - p0) * (p - p0) + v0 - value)) / nullif(sum(abs(value)), 0) AS linear_error,
       sum(abs(v0 - value)) / nullif(sum(abs(value)), 0) AS carry_error
FROM (
    SELECT *, lag(p) OVER series AS p0, lag(value) OVER series AS v0,
           lead(p) OVER series AS p1, lead(value) OVER series AS v1
    FROM numbered_cells WHERE value IS NOT NULL
    WINDOW series AS (PARTITION BY indicator, economy ORDER BY p)
)
WHERE p0 IS NOT NULL AND p1 IS NOT NULL
GROUP BY ALL
