-- The revisions that withdraw a figure under the accounts or move it by more than a quarter.
-- uses: releases, interpolate_linear, benchmark_years, flow_sides
SELECT revision_id, indicator, economy, year, releases.value, panel.value AS baseline, origin AS baseline_origin,
       if(releases.value IS NULL, 'withdrawn', 'moved') AS reason
FROM releases JOIN benchmark_years USING (year) JOIN interpolate_linear panel USING (indicator, economy, year)
WHERE (indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD') OR indicator IN (SELECT indicator FROM flow_sides))
  AND panel.value IS NOT NULL
  AND (releases.value IS NULL OR abs(releases.value - panel.value) > 0.25 * abs(panel.value))
