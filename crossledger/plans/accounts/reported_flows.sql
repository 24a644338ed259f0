-- The own amounts of every economy with a GDP and a peer group; donors have both.
-- uses: fill_gdp, flow_pairs, flow_sides, benchmark_years
SELECT flow, economy, year, fill_group, population, gdp, paid, rec, paid IS NOT NULL AND rec IS NOT NULL AS donor
FROM (SELECT *, unnest((SELECT list(DISTINCT flow) FROM flow_sides)) AS flow FROM fill_gdp WHERE gdp IS NOT NULL)
JOIN benchmark_years USING (year)
LEFT JOIN flow_pairs USING (flow, economy, year)
