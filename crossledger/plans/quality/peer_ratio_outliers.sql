-- Ratios more than four median absolute deviations from their group's median, in logarithms.
-- uses: reported_amounts
SELECT flow, side, economy, year, fill_group, ratio, exp(m) AS typical_ratio, (ln(ratio) - m) / d AS score
FROM (
    SELECT *, median(abs(ln(ratio) - m)) OVER (PARTITION BY flow, side, year, fill_group) AS d
    FROM (
        SELECT *, amount / gdp AS ratio, median(ln(amount / gdp)) OVER peers AS m, count(*) OVER peers AS n
        FROM reported_amounts WHERE amount > 0 AND gdp > 0
        WINDOW peers AS (PARTITION BY flow, side, year, fill_group)
    )
)
WHERE n >= 5 AND d >= 0.000001 AND abs(ln(ratio) - m) > 4 * d
