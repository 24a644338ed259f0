-- How far figures move from their first to their last finite release.
-- uses: releases
SELECT indicator, first_status, count(*) AS cells,
       count(*) FILTER (latest > earliest) AS raised, count(*) FILTER (latest < earliest) AS lowered,
       avg(abs(latest - earliest) / abs(earliest)) AS mean_size,
       median(abs(latest - earliest) / abs(earliest)) AS median_size
FROM (
    SELECT indicator, first(coalesce(status, 'unknown') ORDER BY released_at, revision_id) AS first_status,
           first(value ORDER BY released_at, revision_id) AS earliest,
           last(value ORDER BY released_at, revision_id) AS latest
    FROM releases WHERE value IS NOT NULL
    GROUP BY indicator, economy, year HAVING count(*) >= 2
)
WHERE earliest <> 0
GROUP BY ALL
