-- The economies with exactly one peer group.
SELECT economy, min(fill_group) AS fill_group
FROM fill_map WHERE economy IS NOT NULL
GROUP BY economy HAVING count(DISTINCT fill_group) = 1
