-- uses: flat_events
WITH people AS (
  SELECT app, coalesce(arg_max(version, (event_timestamp, version)), '(none)') AS build,
    bool_or(starts_with(event_name, 'city_')) AS inside, max(event_timestamp) AS seen
  FROM flat_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
  HAVING bool_or(NOT is_intraday AND event_name = 'codex_open' AND pct >= 100)
    AND bool_or(NOT is_intraday AND event_name = 'progress_pct' AND pct >= 100)
)
SELECT app, build AS version, count(*) AS eligible, count(*) FILTER (inside) AS entered,
  max(seen) AS last_ts
FROM people GROUP BY app, build
