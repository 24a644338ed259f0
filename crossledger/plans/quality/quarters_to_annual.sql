-- Quarterly series summed into years, beside their annual counterparts.
-- uses: bop_cells
SELECT quarterly.*, annual.value AS annual_value, coalesce(annual.value, quarter_sum) AS best_value,
       quarter_sum / nullif(annual.value, 0) AS ratio
FROM (
    SELECT series_code, CAST(substr(header, 3, 4) AS INTEGER) AS year,
           CAST(count(*) FILTER (isfinite(cell)) AS INTEGER) AS quarter_count,
           CASE WHEN quarter_count = 4 THEN sum(cell) END AS quarter_sum
    FROM (SELECT DISTINCT series_code, header, cell
          FROM bop_series UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^yr[0-9]{4}_q[1-4]$'))))
    WHERE regexp_full_match(series_code, '([^.]*\.){4}Q')
    GROUP BY 1, 2
) quarterly
LEFT JOIN bop_cells annual ON annual.series_code = quarterly.series_code[:-2] || 'A' AND annual.year = quarterly.year
