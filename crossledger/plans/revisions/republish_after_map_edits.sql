-- The accounts of 2019 and 2023, with the latest version's 2023 under its edited map.
-- uses: regional_accounts_batch, reconciled_amounts, apply_map_edits, flow_sides
SELECT version, year, measure, ordinal, region, if(rebuilt, coalesce(edited, 0), value) AS value, rebuilt
FROM (SELECT *, version = 'v12' AND year = 2023 AS rebuilt FROM regional_accounts_batch WHERE year IN (2019, 2023))
LEFT JOIN (
    SELECT version, year, measure, region, sum(sign * amount) / 1e6 AS edited
    FROM reconciled_amounts JOIN flow_sides USING (flow, side) JOIN apply_map_edits USING (economy)
    GROUP BY ALL
) USING (version, year, measure, region)
