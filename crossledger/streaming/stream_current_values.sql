-- The latest release of every figure.
-- uses: releases
SELECT indicator, economy, year, value, status, revision_id, released_at
FROM releases
QUALIFY row_number() OVER (PARTITION BY indicator, economy, year ORDER BY released_at DESC, revision_id DESC) = 1
