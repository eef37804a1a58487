-- The event table that loading all shards leaves.
-- uses: flat_events
SELECT app, table_date, is_intraday AS provisional, user_pseudo_id, event_name, event_timestamp,
  event_day, first_touch_day, country, version, install_source, device_model, os_version,
  coalesce(len(params), 0)::INT AS param_count
FROM flat_events WHERE preferred AND human
