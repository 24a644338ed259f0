-- The number of offenders against each rule for the inputs.
-- uses: load_mappings
SELECT 'panel_repeats' AS rule, count(*) - count(DISTINCT (indicator, economy)) AS offenders FROM indicator_panel
UNION ALL SELECT 'bop_repeats', count(*) - count(DISTINCT series_code) FROM bop_series
UNION ALL SELECT 'override_repeats', count(*) - count(DISTINCT (indicator, economy, year)) FROM manual_overrides
UNION ALL SELECT 'set_repeats', count(*) - count(DISTINCT (version, region)) FROM region_set
UNION ALL SELECT 'bop_bad_code', count(DISTINCT series_code) FROM bop_series
    WHERE len(string_split(series_code, '.')) <> 5
UNION ALL SELECT 'fill_null', count(*) FROM fill_map WHERE economy IS NULL OR fill_group IS NULL
UNION ALL SELECT 'region_null', count(*) FROM region_map WHERE economy IS NULL OR region IS NULL
UNION ALL SELECT 'fill_conflict', count(*) FROM load_mappings WHERE kind = 'fill' AND state = 'conflict'
UNION ALL SELECT 'region_conflict', count(*) FROM load_mappings WHERE kind = 'region' AND state = 'conflict'
UNION ALL SELECT 'region_unlisted', count(*) FROM (
    SELECT version, region FROM region_map WHERE region IS NOT NULL EXCEPT SELECT version, region FROM region_set)
UNION ALL SELECT 'version_unpaired', count(*) FROM (
    (SELECT version FROM region_map EXCEPT SELECT version FROM region_set)
    UNION ALL (SELECT version FROM region_set EXCEPT SELECT version FROM region_map))
