-- The latest accounts under four ways of estimating missing amounts.
-- uses: reported_amounts, region_members, flow_sides, regional_accounts
WITH variants AS (
    SELECT *, if(scenario = 'population_weight', population, gdp) AS weight
    FROM (SELECT *, unnest(['base', 'population_weight', 'world_peers', 'no_estimates']) AS scenario
          FROM reported_amounts WHERE year = 2023)
), filled AS (
    SELECT scenario, flow, side, economy,
           coalesce(amount, CASE WHEN scenario <> 'no_estimates' THEN weight * (
               sum(amount) FILTER (donor) OVER peers / nullif(sum(weight) FILTER (donor) OVER peers, 0)) END) AS amount
    FROM variants WINDOW peers AS (PARTITION BY scenario, flow, side, if(scenario = 'world_peers', '', fill_group))
), balanced AS (
    SELECT scenario, flow, side, economy,
           amount * (sum(amount) OVER (PARTITION BY scenario, flow) / 2
                     / nullif(sum(amount) OVER (PARTITION BY scenario, flow, side), 0)) AS amount
    FROM filled
), sums AS (
    SELECT scenario, version, region, measure, sum(sign * greatest(amount, 0)) / 1e6 AS amount
    FROM balanced JOIN flow_sides USING (flow, side) JOIN region_members USING (economy) GROUP BY ALL
)
SELECT scenario, measure, ordinal, region, coalesce(amount, 0) AS value,
       coalesce(amount, 0) / nullif(base.value, 0) AS ratio_to_base
FROM (SELECT *, unnest(['base', 'population_weight', 'world_peers', 'no_estimates']) AS scenario
      FROM regional_accounts) base
LEFT JOIN sums USING (scenario, version, region, measure)
