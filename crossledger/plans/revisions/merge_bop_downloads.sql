-- The annual balance-of-payments cells after all downloads.
-- uses: bop_cells, ingest_bop_files
SELECT series_code, year, value, file_id
FROM (
    SELECT * FROM bop_cells WHERE len(fields) = 5 AND value IS NOT NULL
    UNION ALL BY NAME
    SELECT cells.*, downloaded_at FROM ingest_bop_files cells JOIN bop_downloads USING (file_id) WHERE state = 'ok'
)
QUALIFY row_number() OVER (
    PARTITION BY series_code, year ORDER BY downloaded_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
