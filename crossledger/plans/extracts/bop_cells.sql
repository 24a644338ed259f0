-- The annual balance-of-payments cells, in millions, with the fields of their series code.
SELECT DISTINCT series_code, string_split(series_code, '.') AS fields, indicator,
       CAST(substr(header, 3) AS INTEGER) AS year, CASE WHEN isfinite(cell) THEN cell END AS value
FROM bop_series UNPIVOT INCLUDE NULLS (cell FOR header IN (COLUMNS('^yr[0-9]{4}$')))
