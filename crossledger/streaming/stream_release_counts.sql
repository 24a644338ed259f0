-- The feed's volume by release day and indicator.
SELECT CAST(make_timestamp(epoch_us(released_at)) AS DATE) AS release_day, indicator,
       count(*) AS deliveries, count(DISTINCT revision_id) AS revisions,
       count(DISTINCT revision_id) FILTER (isfinite(value) IS NOT TRUE) AS withdrawals,
       count(DISTINCT revision_id) FILTER (epoch_us(received_at) - epoch_us(released_at) > 86400000000) AS late
FROM indicator_revisions
GROUP BY ALL
