-- The panel with one row per series and year; cells that aren't finite are null.
SELECT DISTINCT indicator, economy, CAST(substr(header, 3) AS INTEGER) AS year,
       CASE WHEN isfinite(cell) THEN cell END AS value
FROM indicator_panel UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^yr[0-9]{4}$')))
