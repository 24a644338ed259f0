-- The column names of each download whose header is usable.
-- uses: download_lines
SELECT file_id, names
FROM (SELECT file_id, list_transform(fields, lambda name: regexp_replace(name, '^YR', '')) AS names
      FROM download_lines WHERE line_no = 1)
WHERE list_has_all(names, ['SERIES_CODE', 'INDICATOR']) AND list_unique(names) = len(names)
