-- What each hand-entered figure does.
-- uses: interpolate_linear, panel_years
SELECT entry_id, indicator, economy, year,
       CASE WHEN indicator NOT IN ('SP.POP.TOTL', 'NY.GDP.MKTP.CD') THEN 'other_indicator'
            WHEN year NOT IN (SELECT year FROM panel_years) THEN 'off_axis'
            WHEN isfinite(entry.value) IS NOT TRUE THEN 'no_value'
            WHEN entry_id < max(entry_id) FILTER (isfinite(entry.value)) OVER (PARTITION BY indicator, economy, year)
                THEN 'superseded'
            WHEN source.value IS NULL THEN 'inserts'
            ELSE 'replaces' END AS outcome,
       source.value AS source_value,
       CASE WHEN isfinite(entry.value) THEN entry.value / nullif(source.value, 0) END AS ratio
FROM manual_overrides entry LEFT JOIN interpolate_linear source USING (indicator, economy, year)
