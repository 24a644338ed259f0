-- Each flow and side summed by listed region, in millions.
-- uses: listed_figures, reconciled_amounts, region_members
SELECT version, year, ordinal, region, flow, side, measure, sign, coalesce(sum(amount), 0) / 1e6 AS amount
FROM listed_figures
LEFT JOIN (reconciled_amounts JOIN region_members USING (economy)) USING (version, region, year, flow, side)
GROUP BY ALL
