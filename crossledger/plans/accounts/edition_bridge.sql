-- The steps from the accounts of v11c in 2017 to those of v12 in 2023.
-- uses: economy_accounts, region_members, flow_sides
WITH amounts AS (
    SELECT * FROM economy_accounts UNPIVOT (amount FOR measure IN (
        rem_paid AS RemPaid, rem_rec AS RemRec, inv_paid AS InvPaid, inv_rec AS InvRec, aid_paid AS AidPaid, aid_rec AS AidRec
    )) JOIN region_members USING (economy)
), members AS (
    SELECT * FROM (SELECT economy, measure, region AS was, amount AS earlier FROM amounts WHERE version = 'v11c' AND year = 2017)
    FULL JOIN (SELECT economy, measure, region AS now, amount AS later FROM amounts WHERE version = 'v12' AND year = 2023)
    USING (economy, measure)
), listed AS (
    SELECT DISTINCT measure, region FROM flow_sides, region_set WHERE version IN ('v11c', 'v12')
)
SELECT listed.measure, region,
       coalesce(sum(earlier) FILTER (was = region), 0) AS old_value,
       coalesce(sum(earlier) FILTER (was = region AND now IS NULL), 0) AS dropped,
       coalesce(sum(earlier) FILTER (was = region AND now <> region), 0) AS moved_out,
       coalesce(sum(earlier) FILTER (now = region AND was <> region), 0) AS moved_in,
       coalesce(sum(later) FILTER (now = region AND was IS NULL), 0) AS added,
       coalesce(sum(later - earlier) FILTER (now = region), 0) AS growth,
       coalesce(sum(later) FILTER (now = region), 0) AS new_value
FROM listed LEFT JOIN members USING (measure)
GROUP BY ALL
