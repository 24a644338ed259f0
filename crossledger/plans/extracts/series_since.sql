-- GDP at constant prices from 2015 on, for economies with a value in that time.
-- uses: interpolate_linear
SELECT indicator, economy, year, value
FROM interpolate_linear
WHERE indicator = 'NY.GDP.MKTP.KD' AND year >= 2015
QUALIFY count(value) OVER (PARTITION BY economy) > 0
