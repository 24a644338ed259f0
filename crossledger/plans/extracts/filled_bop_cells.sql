-- Every annual balance-of-payments series with its gaps filled in time.
-- uses: bop_cells
-- include: filled_in_time; cells=bop_cells; keys=series_code
