-- The six measures of the latest year under every version.
-- uses: regional_accounts_batch
SELECT * FROM regional_accounts_batch WHERE year = 2023
