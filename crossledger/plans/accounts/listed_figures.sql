-- A row for each listed region, benchmark year, flow and side.
-- uses: benchmark_years, flow_sides
SELECT *, unnest((SELECT list(flow_sides) FROM flow_sides), recursive := true)
FROM (SELECT version, ordinal, region, unnest((SELECT list(year) FROM benchmark_years)) AS year FROM region_set)
