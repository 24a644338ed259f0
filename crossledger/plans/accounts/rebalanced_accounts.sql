-- The measures after balancing each flow over the listed regions.
-- uses: regional_flows
SELECT version, year, measure, ordinal, region,
       sum(sign * amount * CASE WHEN p > 0 AND r > 0 THEN (p + r) / 2 / if(side = 'paid', p, r) ELSE 1 END) AS value,
       bool_and(p > 0 AND r > 0) AS closed
FROM (
    SELECT *, sum(amount) FILTER (side = 'paid') OVER world AS p, sum(amount) FILTER (side = 'rec') OVER world AS r
    FROM regional_flows WINDOW world AS (PARTITION BY version, year, flow)
)
GROUP BY ALL
