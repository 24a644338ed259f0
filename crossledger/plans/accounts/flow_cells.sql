-- The non-null gap-filled amounts of both sources in the benchmark years, in dollars.
-- uses: interpolate_linear, filled_bop_cells, flow_sides, benchmark_years
SELECT *
FROM (
    SELECT flow, side, economy, year, value AS amount, origin FROM interpolate_linear JOIN flow_sides USING (indicator)
    UNION ALL
    SELECT 'compensation', CASE fields[2] WHEN 'DB_T' THEN 'paid' ELSE 'rec' END, fields[1], year, value * 1e6, origin
    FROM filled_bop_cells
    WHERE indicator = 'Compensation of employees' AND regexp_full_match(series_code, '[^.]*\.(DB|CD)_T\.D1\.USD\.A')
) JOIN benchmark_years USING (year)
WHERE amount IS NOT NULL
