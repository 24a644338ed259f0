-- The five largest amounts of each region, flow and side.
-- uses: reconciled_amounts, region_members
SELECT region, flow, side,
       CAST(row_number() OVER (PARTITION BY region, flow, side ORDER BY own.amount DESC, economy) AS INTEGER) AS place,
       economy, own.amount / 1e6 AS amount,
       own.amount / sum(own.amount) OVER (PARTITION BY region, flow, side) AS share, imputed
FROM reconciled_amounts own JOIN region_members USING (economy)
WHERE version = 'v12' AND year = 2023 AND own.amount > 0
QUALIFY place <= 5
