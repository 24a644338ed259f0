-- Each revision once; a value that isn't finite is null, meaning withdrawn.
SELECT DISTINCT revision_id, indicator, economy, year, CASE WHEN isfinite(value) THEN value END AS value,
       status, released_at, received_at
FROM indicator_revisions
