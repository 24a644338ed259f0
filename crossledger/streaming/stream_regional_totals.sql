-- Regional totals of the latest release of each flow figure, in millions.
-- uses: stream_current_values, region_members, flow_sides
SELECT region, indicator, year, count(*) AS economies, sum(value) / 1e6 AS value
FROM stream_current_values JOIN flow_sides USING (indicator) JOIN region_members USING (economy)
WHERE version = 'v12' AND value IS NOT NULL
GROUP BY ALL
