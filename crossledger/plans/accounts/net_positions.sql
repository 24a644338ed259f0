-- Receipts less payments by region and account, also relative to GDP and population.
-- uses: regional_accounts_batch, fill_gdp, region_members
SELECT year, ordinal, region, account, net,
       net * 1e6 / nullif(gdp, 0) AS share_of_gdp, net * 1e6 / nullif(population, 0) AS per_head
FROM (
    SELECT year, ordinal, region, account, sum(if(measure LIKE '%Rec', value, -value)) AS net
    FROM (
        SELECT *, unnest([CASE measure[:3] WHEN 'Rem' THEN 'remittances' WHEN 'Inv' THEN 'investment' ELSE 'aid' END,
                          'total']) AS account
        FROM regional_accounts_batch WHERE version = 'v12'
    )
    GROUP BY ALL
)
LEFT JOIN (
    SELECT region, year, sum(gdp) AS gdp, sum(population) AS population
    FROM fill_gdp JOIN region_members USING (economy) WHERE version = 'v12' AND gdp IS NOT NULL GROUP BY ALL
) USING (region, year)
