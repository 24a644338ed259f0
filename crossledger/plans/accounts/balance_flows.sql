-- Reported amounts scaled to the mean of their world totals.
-- uses: flow_pairs, peer_groups
SELECT flow, economy, year, paid * ((p + r) / 2 / nullif(p, 0)) AS paid, rec * ((p + r) / 2 / nullif(r, 0)) AS rec
FROM (
    SELECT *, coalesce(sum(paid) OVER world, 0) AS p, coalesce(sum(rec) OVER world, 0) AS r
    FROM flow_pairs JOIN peer_groups USING (economy)
    WINDOW world AS (PARTITION BY flow, year)
)
