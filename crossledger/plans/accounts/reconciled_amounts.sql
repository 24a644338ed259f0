-- The non-null reconciled amounts with one row per side, and whether each is an estimate.
-- uses: reconcile_flows, ratio_impute_pair
SELECT flow, side, economy, year, amount, CASE side WHEN 'paid' THEN paid_imputed ELSE rec_imputed END AS imputed
FROM (SELECT * FROM reconcile_flows UNPIVOT (amount FOR side IN (paid, rec)))
JOIN ratio_impute_pair USING (flow, economy, year)
