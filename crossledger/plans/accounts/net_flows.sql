-- Investment income by region, and the economies whose own is negative.
-- uses: regional_flows, reconciled_amounts, region_members
SELECT version, year, side, ordinal, region, whole.amount AS primary_income, part.amount AS compensation,
       whole.amount - part.amount AS investment, coalesce(negative.economies, 0) AS economies_negative
FROM (SELECT * FROM regional_flows WHERE flow = 'primary_income') whole
JOIN (SELECT * FROM regional_flows WHERE flow = 'compensation') part USING (version, year, side, ordinal, region)
LEFT JOIN (
    SELECT version, region, year, side, count(*) AS economies
    FROM reconciled_amounts whole JOIN reconciled_amounts part USING (economy, year, side)
    JOIN region_members USING (economy)
    WHERE whole.flow = 'primary_income' AND part.flow = 'compensation' AND part.amount > whole.amount
    GROUP BY ALL
) negative USING (version, region, year, side)
