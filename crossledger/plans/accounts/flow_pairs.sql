-- Paid and received amounts side by side.
-- uses: flow_cells
SELECT flow, economy, year, max(amount) FILTER (side = 'paid') AS paid, max(amount) FILTER (side = 'rec') AS rec
FROM flow_cells GROUP BY ALL
