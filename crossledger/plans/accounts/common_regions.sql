-- The zones of economies that chains of shared regions connect.
-- uses: region_members
WITH RECURSIVE links AS (
    SELECT DISTINCT a.version, a.region, b.version AS next_version, b.region AS next_region
    FROM region_members a JOIN region_members b USING (economy)
), reached AS (
    SELECT version, region, min(economy) AS origin FROM region_members GROUP BY ALL
    UNION
    SELECT next_version, next_region, origin FROM reached JOIN links USING (version, region)
), zoned AS (
    SELECT * FROM region_members
    JOIN (SELECT version, region, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (version, region)
)
SELECT DISTINCT economy, zone_id, zone_economies, zone_regions
FROM zoned JOIN (
    SELECT zone_id, count(DISTINCT economy) AS zone_economies, count(DISTINCT (version, region)) AS zone_regions
    FROM zoned GROUP BY zone_id
) USING (zone_id)
