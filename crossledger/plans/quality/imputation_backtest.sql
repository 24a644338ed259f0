-- The errors of estimating each donor from the other donors of its group.
-- uses: reported_amounts
SELECT flow, side, year, count(*) AS tested,
       sum(abs(estimate - amount)) / nullif(sum(abs(amount)), 0) AS weighted_error,
       median(abs(estimate - amount) / nullif(abs(amount), 0)) AS median_error
FROM (
    SELECT *, gdp * (sum(amount) OVER others / nullif(sum(gdp) OVER others, 0)) AS estimate
    FROM reported_amounts WHERE donor
    WINDOW others AS (PARTITION BY flow, side, year, fill_group
                      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
WHERE estimate IS NOT NULL
GROUP BY ALL
