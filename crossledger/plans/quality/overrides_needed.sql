-- The grouped economies and benchmark years that lack population or GDP.
-- uses: peer_groups, benchmark_years, apply_overrides, fill_gdp
SELECT economy, year, p.value IS NULL AS lacks_population, g.value IS NULL AS lacks_gdp,
       CASE WHEN p.value IS NULL THEN 'dropped' WHEN gdp IS NULL THEN 'no_weight' ELSE 'estimated' END AS effect,
       (SELECT max(o.year) FROM apply_overrides o
        WHERE o.overridden AND o.economy = expected.economy AND o.year < expected.year) AS last_override_year
FROM (SELECT economy, unnest((SELECT list(year) FROM benchmark_years)) AS year FROM peer_groups) expected
LEFT JOIN (SELECT * FROM apply_overrides WHERE indicator = 'SP.POP.TOTL') p USING (economy, year)
LEFT JOIN (SELECT * FROM apply_overrides WHERE indicator = 'NY.GDP.MKTP.CD') g USING (economy, year)
LEFT JOIN fill_gdp USING (economy, year)
WHERE p.value IS NULL OR g.value IS NULL
