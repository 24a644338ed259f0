-- What each downloaded file yields.
-- uses: download_headers, download_records, ingest_bop_files
SELECT file_id,
       CASE WHEN coalesce(content, '') = '' THEN 'empty' WHEN names IS NULL THEN 'bad_header' ELSE 'loaded' END
           AS outcome,
       coalesce(accepted, 0) AS lines_accepted, coalesce(rejected, 0) AS lines_rejected,
       coalesce(ok, 0) AS cells_ok, coalesce(missing, 0) AS cells_missing, coalesce(bad, 0) AS cells_bad
FROM bop_downloads
LEFT JOIN download_headers USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) FILTER (accepted) AS accepted, count(*) FILTER (NOT accepted) AS rejected
    FROM download_records GROUP BY ALL
) USING (file_id)
LEFT JOIN (
    SELECT file_id, count(*) FILTER (state = 'ok') AS ok, count(*) FILTER (state = 'missing') AS missing,
           count(*) FILTER (state = 'bad') AS bad
    FROM ingest_bop_files GROUP BY ALL
) USING (file_id)
