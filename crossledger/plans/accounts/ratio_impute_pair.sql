-- Payments and receipts with missing sides estimated.
-- uses: reported_flows, peer_ratios
SELECT flow, economy, year, fill_group, gdp,
       coalesce(own.paid, gdp * paid_ratio) AS paid, coalesce(own.rec, gdp * rec_ratio) AS rec,
       own.paid IS NULL AND paid_ratio IS NOT NULL AS paid_imputed,
       own.rec IS NULL AND rec_ratio IS NOT NULL AS rec_imputed
FROM reported_flows own JOIN peer_ratios USING (flow, year, fill_group)
