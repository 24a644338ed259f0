-- Missing amounts from a log-linear fit on GDP and population, with an intercept per peer group.
-- uses: reported_amounts
WITH logs AS (
    SELECT *, ln(gdp) AS g, ln(population) AS p, CASE WHEN amount > 0 THEN ln(amount) END AS a
    FROM reported_amounts WHERE gdp > 0 AND population > 0
), means AS (
    SELECT flow, side, year, fill_group, avg(g) AS mean_g, avg(p) AS mean_p, avg(a) AS mean_a
    FROM logs WHERE amount > 0 GROUP BY ALL
), sums AS (
    SELECT flow, side, year, count(*) - count(DISTINCT fill_group) AS spare_rows,
           sum(pow(g - mean_g, 2)) AS gg, sum((g - mean_g) * (p - mean_p)) AS gp, sum(pow(p - mean_p, 2)) AS pp,
           sum((g - mean_g) * (a - mean_a)) AS ga, sum((p - mean_p) * (a - mean_a)) AS pa
    FROM logs JOIN means USING (flow, side, year, fill_group) WHERE amount > 0 GROUP BY ALL
), slopes AS (
    SELECT flow, side, year, (ga * pp - pa * gp) / (gg * pp - gp * gp) AS gdp_slope,
           (pa * gg - ga * gp) / (gg * pp - gp * gp) AS population_slope
    FROM sums WHERE spare_rows >= 10 AND gg * pp - gp * gp > 1e-12 * gg * pp
)
SELECT flow, side, economy, year, gdp_slope, population_slope,
       exp(mean_a + gdp_slope * (g - mean_g) + population_slope * (p - mean_p)) AS estimate
FROM logs LEFT JOIN slopes USING (flow, side, year) LEFT JOIN means USING (flow, side, year, fill_group)
WHERE amount IS NULL
