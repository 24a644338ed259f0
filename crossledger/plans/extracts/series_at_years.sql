-- GDP at constant prices in 2015 and 2023, for economies with a value in either year.
-- uses: interpolate_linear
SELECT indicator, economy, year, value
FROM interpolate_linear
WHERE indicator = 'NY.GDP.MKTP.KD' AND year IN (2015, 2023)
QUALIFY count(value) OVER (PARTITION BY economy) > 0
