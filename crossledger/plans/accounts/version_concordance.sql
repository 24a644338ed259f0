-- How the GDP of each region divides among the regions of every other version.
-- uses: region_members, fill_gdp
SELECT *, gdp / nullif(sum(gdp) OVER (PARTITION BY from_version, from_region, to_version), 0) AS share
FROM (
    SELECT a.version AS from_version, a.region AS from_region, b.version AS to_version, b.region AS to_region,
           count(*) AS economies, coalesce(sum(gdp), 0) AS gdp
    FROM region_members a JOIN region_members b USING (economy)
    LEFT JOIN (SELECT * FROM fill_gdp WHERE year = 2023) USING (economy)
    WHERE a.version <> b.version
    GROUP BY ALL
)
