-- Positive observations at least eight times above or below both their neighbours.
-- uses: wide_to_long
SELECT indicator, economy, year, value,
       CASE WHEN value >= 8 * lag(value) OVER series AND value >= 8 * lead(value) OVER series THEN 'high'
            WHEN value <= lag(value) OVER series / 8 AND value <= lead(value) OVER series / 8 THEN 'low'
       END AS direction,
       lag(year) OVER series AS previous_year, lag(value) OVER series AS previous_value,
       lead(year) OVER series AS next_year, lead(value) OVER series AS next_value
FROM wide_to_long JOIN indicator_catalog USING (indicator)
WHERE value > 0 AND unit IN ('persons', 'dollars')
WINDOW series AS (PARTITION BY indicator, economy ORDER BY year)
QUALIFY direction IS NOT NULL
