-- World totals, in millions, at each step from the sources to the published accounts.
-- uses: listed_figures, flow_cells, reported_amounts, balance_report, reconciled_amounts, region_members
SELECT version, flow, year, side,
       coalesce(sourced, 0) / 1e6 AS source_total, coalesce(kept, 0) / 1e6 AS kept_total,
       if(side = 'paid', paid_total, rec_total) / 1e6 AS filled_total,
       coalesce(if(side = 'paid', paid_total * paid_factor, rec_total * rec_factor), 0) / 1e6 AS balanced_total,
       coalesce(floored, 0) / 1e6 AS floored_total, coalesce(published, 0) / 1e6 AS published_total
FROM (SELECT DISTINCT version, flow, year, side FROM listed_figures)
JOIN balance_report USING (flow, year)
LEFT JOIN (SELECT flow, year, side, sum(amount) AS sourced FROM flow_cells GROUP BY ALL) USING (flow, year, side)
LEFT JOIN (SELECT flow, year, side, sum(amount) AS kept FROM reported_amounts GROUP BY ALL) USING (flow, year, side)
LEFT JOIN (SELECT flow, year, side, sum(amount) AS floored FROM reconciled_amounts GROUP BY ALL)
    USING (flow, year, side)
LEFT JOIN (
    SELECT version, flow, year, side, sum(amount) AS published
    FROM reconciled_amounts JOIN region_members USING (economy) GROUP BY ALL
) USING (version, flow, year, side)
