-- The panel's cells with their position p on an axis of n years.
-- uses: wide_to_long
SELECT *, row_number() OVER (series ORDER BY year) AS p, count(*) OVER series AS n
FROM wide_to_long WINDOW series AS (PARTITION BY indicator, economy)
