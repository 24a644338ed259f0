-- The six sheets of each handed-over pair, side by side.
-- uses: regional_accounts_batch
SELECT version, year, CAST(row_number() OVER (PARTITION BY version, year ORDER BY ordinal) AS INTEGER) AS position,
       region,
       max(value) FILTER (measure = 'RemPaid') AS rem_paid, max(value) FILTER (measure = 'RemRec') AS rem_rec,
       max(value) FILTER (measure = 'InvPaid') AS inv_paid, max(value) FILTER (measure = 'InvRec') AS inv_rec,
       max(value) FILTER (measure = 'AidPaid') AS aid_paid, max(value) FILTER (measure = 'AidRec') AS aid_rec
FROM regional_accounts_batch
WHERE (version = 'v12' AND year IN (2019, 2023)) OR (version = 'v11c' AND year = 2017)
GROUP BY version, year, ordinal, region
