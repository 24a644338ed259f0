-- Each sheet's economies with their label and its state.
SELECT kind, version, economy, label,
       CASE WHEN label_count = 0 THEN 'blank'
            WHEN label_count > 1 THEN 'conflict'
            WHEN kind = 'region' AND NOT EXISTS (
                SELECT 1 FROM region_set s WHERE s.version = entries.version AND s.region = entries.label
            ) THEN 'unlisted'
            ELSE 'ok' END AS state,
       row_count, label_count
FROM (
    SELECT kind, version, economy, CASE WHEN count(DISTINCT written) = 1 THEN min(written) END AS label,
           count(*) AS row_count, count(DISTINCT written) AS label_count
    FROM (SELECT 'fill' AS kind, 'all' AS version, economy, fill_group AS written FROM fill_map
          UNION ALL SELECT 'region', version, economy, region FROM region_map)
    WHERE economy IS NOT NULL
    GROUP BY kind, version, economy
) entries
