-- The six measures of the latest version and year.
-- uses: regional_accounts_batch
SELECT * FROM regional_accounts_batch WHERE version = 'v12' AND year = 2023
