-- The six measures of each economy, in millions.
-- uses: reconcile_flows, flow_sides
SELECT economy, year,
       sum(term) FILTER (measure = 'RemPaid') AS rem_paid, sum(term) FILTER (measure = 'RemRec') AS rem_rec,
       sum(term) FILTER (measure = 'InvPaid') AS inv_paid, sum(term) FILTER (measure = 'InvRec') AS inv_rec,
       sum(term) FILTER (measure = 'AidPaid') AS aid_paid, sum(term) FILTER (measure = 'AidRec') AS aid_rec,
       count(amount) = 8 AS complete
FROM (
    SELECT *, sign * coalesce(amount, 0) / 1e6 AS term
    FROM (SELECT * FROM reconcile_flows UNPIVOT INCLUDE NULLS (amount FOR side IN (paid, rec)))
    JOIN flow_sides USING (flow, side)
)
GROUP BY economy, year
