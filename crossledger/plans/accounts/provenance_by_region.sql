-- Regional amounts split by where they came from.
-- uses: reconciled_amounts, region_members, flow_cells
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY region, flow, side, year), 0) AS share
FROM (
    SELECT region, flow, side, year, if(imputed, 'estimated', cells.origin) AS origin,
           count(*) AS economies, sum(own.amount) / 1e6 AS amount
    FROM reconciled_amounts own JOIN region_members USING (economy)
    LEFT JOIN flow_cells cells USING (flow, side, economy, year)
    WHERE version = 'v12'
    GROUP BY 1, 2, 3, 4, 5
)
