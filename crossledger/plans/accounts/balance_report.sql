-- World totals after estimation, and the factors that balance them.
-- uses: ratio_impute_pair, flow_sides, benchmark_years
SELECT *, paid_total / nullif(rec_total, 0) AS scale,
       (paid_total + rec_total) / 2 / nullif(paid_total, 0) AS paid_factor,
       (paid_total + rec_total) / 2 / nullif(rec_total, 0) AS rec_factor
FROM (
    SELECT flow, year, coalesce(sum(paid), 0) AS paid_total, coalesce(sum(rec), 0) AS rec_total
    FROM (SELECT year, unnest((SELECT list(DISTINCT flow) FROM flow_sides)) AS flow FROM benchmark_years)
    LEFT JOIN ratio_impute_pair USING (flow, year)
    GROUP BY ALL
)
