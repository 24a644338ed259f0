-- The measures at constant prices and their yearly growth between benchmark years.
-- uses: regional_accounts_batch, interpolate_linear, region_members
SELECT year, measure, ordinal, region, deflator, real_value,
       CASE WHEN real_value > 0 AND lag(real_value) OVER figure > 0
            THEN pow(real_value / lag(real_value) OVER figure, 1 / (year - lag(year) OVER figure)) END AS yearly_factor
FROM (
    SELECT *, value / deflator AS real_value
    FROM regional_accounts_batch LEFT JOIN (
        SELECT version, region, year, sum(nominal.value) / sum(constant.value) AS deflator
        FROM (SELECT * FROM interpolate_linear WHERE indicator = 'NY.GDP.MKTP.CD' AND value > 0) nominal
        JOIN (SELECT * FROM interpolate_linear WHERE indicator = 'NY.GDP.MKTP.KD' AND value > 0) constant
            USING (economy, year)
        JOIN region_members USING (economy)
        GROUP BY ALL
    ) USING (version, region, year)
    WHERE version = 'v12'
)
WINDOW figure AS (PARTITION BY measure, ordinal ORDER BY year)
