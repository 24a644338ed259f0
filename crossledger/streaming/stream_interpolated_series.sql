-- Population and GDP after all revisions, filled in time on an axis that includes 2025.
-- uses: merge_revisions, panel_years
WITH cells AS (
    SELECT indicator, economy, year, value
    FROM (
        SELECT *, unnest((SELECT list(year) || [2025] FROM panel_years)) AS year
        FROM (SELECT DISTINCT indicator, economy FROM merge_revisions
              WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD'))
    )
    LEFT JOIN merge_revisions USING (indicator, economy, year)
)
-- include: filled_in_time; cells=cells; keys=indicator, economy
