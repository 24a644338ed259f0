-- Each amount from the first of four sources that has one.
-- uses: reported_amounts
SELECT flow, side, economy, year, coalesce(own, gdp * by_pair, gdp * by_group, gdp * by_world) AS amount,
       CASE WHEN own IS NOT NULL THEN 'own' WHEN by_pair IS NOT NULL THEN 'pair'
            WHEN by_group IS NOT NULL THEN 'group' WHEN by_world IS NOT NULL THEN 'world' ELSE 'none' END AS basis
FROM (
    SELECT flow, side, economy, year, gdp, amount AS own,
           sum(amount) FILTER (donor) OVER peers / nullif(sum(gdp) FILTER (donor) OVER peers, 0) AS by_pair,
           sum(amount) OVER peers / nullif(sum(gdp) FILTER (amount IS NOT NULL) OVER peers, 0) AS by_group,
           sum(amount) OVER world / nullif(sum(gdp) FILTER (amount IS NOT NULL) OVER world, 0) AS by_world
    FROM reported_amounts
    WINDOW peers AS (PARTITION BY flow, side, year, fill_group), world AS (PARTITION BY flow, side, year)
)
