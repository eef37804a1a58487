-- Each app's latest intraday shard, robots included.
-- uses: flat_events
SELECT * FROM flat_events WHERE is_intraday AND table_date = live_date
