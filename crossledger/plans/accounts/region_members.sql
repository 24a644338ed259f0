-- The economies with exactly one region in a version, which lists it.
-- uses: load_mappings
SELECT version, label AS region, economy FROM load_mappings WHERE kind = 'region' AND state = 'ok'
