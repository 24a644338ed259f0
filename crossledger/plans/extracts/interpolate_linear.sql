-- Every panel series with its gaps filled in time.
-- uses: wide_to_long
-- include: filled_in_time; cells=wide_to_long; keys=indicator, economy
