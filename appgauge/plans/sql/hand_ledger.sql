-- The ledger rows that hand entries leave.
-- uses: entry_amounts
SELECT * FROM entry_amounts WHERE series IN ('ad_revenue', 'purchases', 'spend')
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY day, series)
