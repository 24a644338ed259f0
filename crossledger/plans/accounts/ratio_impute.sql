-- Catalogued indicators, estimated from their weight and the peers' ratio where they are missing.
-- uses: fill_gdp, interpolate_linear
SELECT indicator, economy, year, coalesce(own, estimate) AS value, own IS NULL AND estimate IS NOT NULL AS imputed
FROM (
    SELECT indicator, economy, year, value AS own,
           weight * (sum(value) OVER peers / nullif(sum(weight) FILTER (value IS NOT NULL) OVER peers, 0)) AS estimate
    FROM (SELECT * FROM fill_gdp UNPIVOT (weight FOR fill_by IN (population, gdp)))
    JOIN indicator_catalog USING (fill_by)
    LEFT JOIN interpolate_linear USING (indicator, economy, year)
    WHERE indicator <> 'NY.GDP.MKTP.CD'
    WINDOW peers AS (PARTITION BY indicator, year, fill_group)
)
