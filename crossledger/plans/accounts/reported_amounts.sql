-- The own amounts with one row per side, missing ones included.
-- uses: reported_flows
SELECT * FROM reported_flows UNPIVOT INCLUDE NULLS (amount FOR side IN (paid, rec))
