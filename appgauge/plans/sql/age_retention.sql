-- uses: flat_events
WITH kept AS (
  SELECT * FROM flat_events
  WHERE human AND user_pseudo_id IS NOT NULL AND table_date BETWEEN live_date - 4 AND live_date
), installs AS (
  SELECT app, user_pseudo_id, min(event_timestamp) AS t0, min(event_day) AS day,
    coalesce(arg_min(nullif(version, ''), (event_timestamp, version)), '?') AS build
  FROM kept WHERE event_name = 'first_open' GROUP BY app, user_pseudo_id
  HAVING t0 <= epoch_us(TIMESTAMP '2025-03-18 09:00:00')
), judged AS (
  SELECT *, EXISTS (FROM kept k WHERE k.app = i.app AND k.user_pseudo_id = i.user_pseudo_id
    AND k.event_timestamp - i.t0 > 86400000000
      AND k.event_timestamp - i.t0 <= 172800000000) AS came_back
  FROM installs i
)
SELECT app, scope, label, count(*) AS base, count(*) FILTER (came_back) AS retained,
  100 * retained / base AS pct
FROM judged, LATERAL (VALUES ('all', 'all'), ('version', build),
  ('day', day::VARCHAR)) scopes(scope, label)
GROUP BY app, scope, label HAVING scope <> 'version' OR base >= 5
