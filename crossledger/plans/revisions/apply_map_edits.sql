-- The region maps after the latest edit of each entry.
-- uses: load_mappings
SELECT version, economy, region, edit_id,
       EXISTS (SELECT 1 FROM region_set s WHERE s.version = entries.version AND s.region = entries.region) AS listed
FROM (
    SELECT version, economy, if(edit_id IS NULL, label, region) AS region, edit_id
    FROM (SELECT * FROM load_mappings WHERE kind = 'region') FULL JOIN (
        SELECT * FROM region_map_edits
        QUALIFY row_number() OVER (PARTITION BY version, economy ORDER BY edited_at DESC, edit_id DESC) = 1
    ) USING (version, economy)
) entries
WHERE region IS NOT NULL
