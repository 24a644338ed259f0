-- Each unbroken stretch of missing cells.
-- uses: numbered_cells, benchmark_years
SELECT *, (SELECT CAST(count(*) AS INTEGER) FROM benchmark_years b WHERE b.year BETWEEN first_year AND last_year)
          AS benchmark_years
FROM (
    SELECT indicator, economy, min(year) AS first_year, max(year) AS last_year, CAST(count(*) AS INTEGER) AS cells,
           CASE WHEN count(*) = n THEN 'empty' WHEN min(p) = 1 THEN 'leading'
                WHEN max(p) = n THEN 'trailing' ELSE 'inner' END AS kind
    FROM (SELECT *, p - row_number() OVER (PARTITION BY indicator, economy ORDER BY p) AS run
          FROM numbered_cells WHERE value IS NULL)
    GROUP BY indicator, economy, n, run
)
