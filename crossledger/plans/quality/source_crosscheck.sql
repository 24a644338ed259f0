-- Primary income in both sources, in the years that both have.
-- uses: wide_to_long, bop_cells, flow_sides, panel_years
SELECT economy, side,
       CAST(count(panel.value + bop.value) AS INTEGER) AS years_both,
       CAST(count(*) FILTER (bop.value IS NULL) AS INTEGER) AS years_panel_only,
       CAST(count(*) FILTER (panel.value IS NULL) AS INTEGER) AS years_bop_only,
       min(bop.value / nullif(panel.value, 0)) AS min_ratio, max(bop.value / nullif(panel.value, 0)) AS max_ratio
FROM (SELECT * FROM wide_to_long JOIN flow_sides USING (indicator) WHERE flow = 'primary_income') panel
FULL JOIN (
    SELECT fields[1] AS economy, if(fields[2] = 'DB_T', 'paid', 'rec') AS side, year, value * 1e6 AS value
    FROM bop_cells WHERE regexp_full_match(series_code, '[^.]*\.(DB|CD)_T\.PI0\.USD\.A')
) bop USING (economy, side, year)
WHERE coalesce(panel.value, bop.value) IS NOT NULL
  AND year IN (SELECT year FROM panel_years)
  AND 'yr' || year IN (SELECT column_name FROM (DESCRIBE SELECT * FROM bop_series))
GROUP BY ALL
