-- uses: flat_events
SELECT app, user_pseudo_id, row_number() OVER in_order AS seq, md5(user_pseudo_id)[:6] AS tag,
  event_timestamp, event_name, step, pct, secs_since_install,
  event_timestamp - lag(event_timestamp) OVER in_order AS gap_micros,
  count(*) OVER person AS user_events,
  count(*) OVER (PARTITION BY app, user_pseudo_id, event_name) AS name_events,
  max(event_timestamp) OVER person - min(event_timestamp) OVER person AS span_micros
FROM flat_events WHERE NOT is_intraday AND user_pseudo_id IS NOT NULL
WINDOW person AS (PARTITION BY app, user_pseudo_id),
  in_order AS (PARTITION BY app, user_pseudo_id
    ORDER BY event_timestamp, event_name, step NULLS FIRST, pct NULLS FIRST,
    secs_since_install NULLS FIRST)
