-- GDP, estimated from population and the peers' GDP per head where it is missing.
-- uses: apply_overrides, peer_groups
SELECT economy, year, fill_group, population, coalesce(own, estimate) AS gdp,
       own IS NULL AND estimate IS NOT NULL AS imputed
FROM (
    SELECT economy, year, fill_group, p.value AS population, g.value AS own,
           p.value * (sum(g.value) OVER peers
                      / nullif(sum(p.value) FILTER (g.value IS NOT NULL) OVER peers, 0)) AS estimate
    FROM (SELECT * FROM apply_overrides WHERE indicator = 'SP.POP.TOTL') p
    LEFT JOIN (SELECT * FROM apply_overrides WHERE indicator = 'NY.GDP.MKTP.CD') g USING (economy, year)
    JOIN peer_groups USING (economy)
    WINDOW peers AS (PARTITION BY year, fill_group)
)
