-- The standing requests, estimated from peers, balanced if they are pairs, and summed by region.
-- uses: interpolate_linear, peer_groups, region_members, panel_years
WITH sides(request, side, indicator, weighted_by) AS (
    VALUES ('labour', 'single', 'XL.WORK.HEAD', 'SP.POP.TOTL'), ('stakes', 'single', 'XF.STAK.NETT', 'NY.GDP.MKTP.KD'),
           ('trade', 'paid', 'XT.BGHT.AWAY', 'NY.GDP.MKTP.KD'), ('trade', 'rec', 'XT.SOLD.AWAY', 'NY.GDP.MKTP.KD')
), members AS (
    SELECT request, side, w.economy, w.year, fill_group, w.value AS weight, own.value AS own,
           bool_and(own.value IS NOT NULL) OVER (PARTITION BY request, w.economy, w.year) AS donor
    FROM sides JOIN interpolate_linear w ON w.indicator = weighted_by AND w.value IS NOT NULL
    JOIN peer_groups USING (economy)
    LEFT JOIN interpolate_linear own ON (own.indicator, own.economy, own.year) = (sides.indicator, w.economy, w.year)
), filled AS (
    SELECT *, coalesce(own, weight * (sum(own) FILTER (donor) OVER peers / nullif(sum(weight) FILTER (donor) OVER peers, 0))) AS amount
    FROM members WINDOW peers AS (PARTITION BY request, side, year, fill_group)
), balanced AS (
    SELECT *, amount * (sum(amount) OVER (PARTITION BY request, year) / 2
                        / nullif(sum(amount) OVER (PARTITION BY request, side, year), 0)) AS scaled
    FROM filled
), sums AS (
    SELECT request, side, version, year, region, count(amount) FILTER (own IS NULL) AS estimated,
           sum(if(side = 'single', amount, greatest(scaled, 0))) / 1e6 AS value
    FROM balanced JOIN region_members USING (economy) GROUP BY ALL
)
SELECT request, side, version, year, ordinal, region, coalesce(value, 0) AS value, coalesce(estimated, 0) AS estimated
FROM (SELECT * FROM sides, panel_years, region_set) LEFT JOIN sums USING (request, side, version, year, region)
