-- The series of each source, indicator and year, counted by the origin of their value.
-- uses: interpolate_linear, filled_bop_cells
SELECT source, indicator, year, count(*) AS series_count,
       count(*) FILTER (origin = 'observed') AS observed, count(*) FILTER (origin = 'interpolated') AS interpolated,
       count(*) FILTER (origin = 'carried') AS carried, count(*) FILTER (origin = 'missing') AS missing
FROM (SELECT 'panel' AS source, indicator, year, origin FROM interpolate_linear
      UNION ALL SELECT 'bop', indicator, year, origin FROM filled_bop_cells WHERE indicator IS NOT NULL)
GROUP BY ALL
