-- The six measures of all versions and benchmark years.
-- uses: regional_flows
SELECT version, year, measure, ordinal, region, sum(sign * amount) AS value FROM regional_flows GROUP BY ALL
