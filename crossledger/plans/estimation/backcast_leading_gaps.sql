-- Population and GDP chained back from their first observation by the peers' growth.
-- uses: wide_to_long, peer_groups
WITH cells AS (
    SELECT *, lead(value) OVER (series ORDER BY year) AS following,
           min(year) FILTER (value IS NOT NULL) OVER series AS anchor_year,
           arg_min(value, year) FILTER (value IS NOT NULL) OVER series AS anchor
    FROM wide_to_long JOIN peer_groups USING (economy)
    WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD')
    WINDOW series AS (PARTITION BY indicator, economy)
), links AS (
    SELECT indicator, fill_group, year, sum(value) / sum(following) AS link
    FROM cells WHERE value > 0 AND following > 0 GROUP BY ALL
)
SELECT indicator, economy, year, anchor_year,
       CASE WHEN count(link) OVER chain = count(*) OVER chain THEN anchor * product(link) OVER chain END AS value
FROM cells LEFT JOIN links USING (indicator, fill_group, year)
WHERE year < anchor_year
WINDOW chain AS (PARTITION BY indicator, economy ORDER BY year DESC)
