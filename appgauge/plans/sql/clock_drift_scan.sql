-- uses: flat_events
SELECT app, user_pseudo_id, count(*) AS events, min(event_timestamp) AS first_ts,
  max(event_timestamp) AS last_ts,
  max(secs_since_install) - min(secs_since_install) AS device_secs,
  round((last_ts - first_ts) / 1000000)::BIGINT AS server_secs,
  device_secs - server_secs AS drift_secs
FROM flat_events WHERE NOT is_intraday AND user_pseudo_id IS NOT NULL
  AND secs_since_install IS NOT NULL
GROUP BY app, user_pseudo_id HAVING count(*) >= 5 AND drift_secs > 3600
QUALIFY row_number() OVER (PARTITION BY app ORDER BY drift_secs DESC, user_pseudo_id) <= 60
