-- The periods in which each value of a figure was the published one.
-- uses: releases
SELECT indicator, economy, year, released_at AS valid_from,
       lead(released_at) OVER (PARTITION BY indicator, economy, year ORDER BY released_at) AS valid_to,
       value, revision_id
FROM (
    SELECT * FROM (
        SELECT * FROM releases
        QUALIFY revision_id = max(revision_id) OVER (PARTITION BY indicator, economy, year, released_at)
    )
    WINDOW figure AS (PARTITION BY indicator, economy, year ORDER BY released_at)
    QUALIFY row_number() OVER figure = 1 OR value IS DISTINCT FROM lag(value) OVER figure
)
