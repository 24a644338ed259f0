-- The years for which the panel has a column.
SELECT CAST(substr(column_name, 3) AS INTEGER) AS year
FROM (DESCRIBE SELECT * FROM indicator_panel)
WHERE regexp_full_match(column_name, 'yr[0-9]{4}')
