-- Missing amounts from the five nearest donors, found here by comparing with every donor of the group.
-- uses: reported_flows
WITH points AS (
    SELECT *, ln(population) AS x, ln(gdp) AS y FROM reported_flows WHERE year = 2023 AND population > 0 AND gdp > 0
), nearest AS (
    SELECT seeker.*, peer.economy AS peer, peer.gdp AS peer_gdp, peer.paid AS peer_paid, peer.rec AS peer_rec,
           row_number() OVER (PARTITION BY seeker.flow, seeker.economy
                              ORDER BY pow(seeker.x - peer.x, 2) + pow(seeker.y - peer.y, 2), peer.economy) AS place
    FROM (SELECT * FROM points WHERE NOT donor) seeker
    LEFT JOIN (SELECT * FROM points WHERE donor) peer USING (flow, fill_group)
    QUALIFY place <= 5
)
SELECT flow, economy, CAST(count(peer) AS INTEGER) AS neighbours, arg_min(peer, place) AS nearest_economy,
       coalesce(paid, gdp * (sum(peer_paid) / sum(peer_gdp))) AS paid,
       coalesce(rec, gdp * (sum(peer_rec) / sum(peer_gdp))) AS rec
FROM nearest GROUP BY flow, economy, gdp, nearest.paid, nearest.rec
