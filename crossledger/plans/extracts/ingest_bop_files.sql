-- The year cells of all accepted lines.
-- uses: download_records
SELECT file_id, line_no, series_code, indicator, CAST(name AS INTEGER) AS year,
       CASE WHEN regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS value,
       CASE WHEN value IS NOT NULL THEN 'ok' WHEN cell IN ('', 'NA', 'n/a') THEN 'missing' ELSE 'bad' END AS state
FROM (
    SELECT file_id, line_no, series_code, nullif(fields[list_position(names, 'INDICATOR')], '') AS indicator,
           unnest(names) AS name, trim(unnest(fields), ' ') AS cell
    FROM download_records WHERE accepted
)
WHERE regexp_full_match(name, '[0-9]{4}')
