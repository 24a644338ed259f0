-- When each side of a flow first arrived with a finite value.
-- uses: releases, flow_sides
SELECT flow, economy, year,
       min(received_at) FILTER (side = 'paid') AS first_paid_at, min(received_at) FILTER (side = 'rec') AS first_rec_at,
       CASE WHEN count(DISTINCT side) = 2 THEN greatest(first_paid_at, first_rec_at) END AS complete_at
FROM releases JOIN flow_sides USING (indicator)
WHERE value IS NOT NULL
GROUP BY flow, economy, year
