-- The panel's cells after all revisions.
-- uses: wide_to_long, releases, panel_years
SELECT * FROM (
    SELECT indicator, economy, year, if(revision_id IS NULL, panel.value, latest.value) AS value, revision_id
    FROM wide_to_long panel FULL JOIN (
        SELECT * FROM releases
        WHERE year IN (SELECT year FROM panel_years) OR year = 2025
        QUALIFY row_number() OVER (
            PARTITION BY indicator, economy, year ORDER BY released_at DESC, revision_id DESC) = 1
    ) latest USING (indicator, economy, year)
)
WHERE value IS NOT NULL
