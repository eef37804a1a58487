-- People's events in final shards.
-- uses: flat_events
SELECT * FROM flat_events WHERE human AND NOT is_intraday
