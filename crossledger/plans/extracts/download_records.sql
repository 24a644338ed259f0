-- The lines under a usable header, and whether each is accepted.
-- uses: download_lines, download_headers
SELECT *, fields[list_position(names, 'SERIES_CODE')] AS series_code,
       coalesce(len(fields) = len(names) AND len(string_split(series_code, '.')) = 5, false) AS accepted
FROM download_lines JOIN download_headers USING (file_id)
WHERE line_no > 1
