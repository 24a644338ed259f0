-- Flow series with gaps filled through their share of GDP.
-- uses: wide_to_long, interpolate_linear, flow_sides
WITH shares AS (
    SELECT flows.indicator, economy, year, flows.value AS amount, gdp.value AS gdp, flows.value / gdp.value AS value
    FROM (SELECT * FROM wide_to_long WHERE indicator IN (SELECT indicator FROM flow_sides)) flows
    LEFT JOIN (SELECT * FROM interpolate_linear WHERE indicator = 'NY.GDP.MKTP.CD' AND value > 0) gdp
        USING (economy, year)
), filled AS (
    -- include: filled_in_time; cells=shares; keys=indicator, economy
)
SELECT indicator, economy, year, coalesce(amount, filled.value * gdp) AS value,
       CASE WHEN amount IS NOT NULL THEN 'observed'
            WHEN filled.value * gdp IS NULL THEN 'missing' ELSE 'guided' END AS origin
FROM filled
