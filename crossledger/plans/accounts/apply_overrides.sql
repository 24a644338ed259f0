-- Gap-filled population and GDP under the latest usable hand-entered figures.
-- uses: interpolate_linear, panel_years
SELECT indicator, economy, year, coalesce(entered.value, filled.value) AS value,
       entered.value IS NOT NULL AS overridden
FROM (SELECT * FROM interpolate_linear WHERE value IS NOT NULL) filled
FULL JOIN (
    SELECT indicator, economy, year, arg_max(value, entry_id) AS value
    FROM manual_overrides JOIN panel_years USING (year) WHERE isfinite(value) GROUP BY ALL
) entered USING (indicator, economy, year)
WHERE indicator IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD')
