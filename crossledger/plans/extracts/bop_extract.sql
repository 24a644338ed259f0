-- Compensation paid in the benchmark years, in dollars.
-- uses: filled_bop_cells, benchmark_years
SELECT series_code, fields[1] AS economy, year, value * 1e6 AS value
FROM filled_bop_cells JOIN benchmark_years USING (year)
WHERE indicator = 'Compensation of employees' AND len(fields) = 5 AND fields[2] = 'DB_T'
QUALIFY count(value) OVER (PARTITION BY series_code) > 0
