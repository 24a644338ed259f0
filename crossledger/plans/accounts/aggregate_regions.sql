-- Additive indicators summed by listed region, in millions.
-- uses: interpolate_linear, region_members, panel_years
SELECT version, indicator, year, ordinal, region, coalesce(amount, 0) / 1e6 AS value
FROM (
    SELECT *, unnest((SELECT list(indicator) FROM indicator_catalog WHERE unit IN ('persons', 'dollars'))) AS indicator
    FROM (SELECT *, unnest((SELECT list(year) FROM panel_years)) AS year FROM region_set)
)
LEFT JOIN (
    SELECT version, region, indicator, year, sum(value) AS amount
    FROM interpolate_linear JOIN region_members USING (economy) GROUP BY ALL
) USING (version, region, indicator, year)
