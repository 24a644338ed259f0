-- Estimated, balanced and floored payments and receipts.
-- uses: ratio_impute_pair, balance_report
SELECT flow, economy, year,
       CASE WHEN paid * paid_factor < 0 THEN 0 ELSE paid * paid_factor END AS paid,
       CASE WHEN rec * rec_factor < 0 THEN 0 ELSE rec * rec_factor END AS rec,
       scale
FROM ratio_impute_pair JOIN balance_report USING (flow, year)
