-- The panel's economies that a sheet doesn't place.
-- uses: load_mappings, interpolate_linear
WITH expected AS (
    SELECT DISTINCT 'fill' AS kind, 'all' AS version, economy FROM indicator_panel
    UNION
    SELECT 'region', unnest((SELECT list(DISTINCT version) FROM region_set)), economy FROM indicator_panel
), loose_keys AS (
    SELECT economy, translate(trim(economy, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS loose
    FROM (SELECT economy FROM expected UNION SELECT economy FROM load_mappings)
)
SELECT kind, version, economy, coalesce(state, 'absent') AS problem,
       CASE WHEN state IS NULL THEN spelling END AS near_match, value AS gdp
FROM expected JOIN loose_keys USING (economy)
LEFT JOIN load_mappings USING (kind, version, economy)
LEFT JOIN (
    SELECT kind, version, loose, min(economy) AS spelling
    FROM load_mappings JOIN loose_keys USING (economy) GROUP BY ALL
) USING (kind, version, loose)
LEFT JOIN (SELECT * FROM interpolate_linear WHERE indicator = 'NY.GDP.MKTP.CD' AND year = 2023) USING (economy)
WHERE state IS DISTINCT FROM 'ok'
