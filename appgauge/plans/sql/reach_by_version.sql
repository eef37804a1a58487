-- uses: settled_events
WITH people AS (
  SELECT app, arg_min(version, (event_timestamp, version)) AS build,
    least(101, greatest(0, coalesce(max(pct) FILTER (event_name = 'progress_pct'), 0))) AS best
  FROM settled_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
  HAVING build IS NOT NULL
)
SELECT app, version, b::INT AS bucket, count(*) FILTER (best = b) AS users,
  count(*) AS version_users,
  100 * count(*) FILTER (best > 0) / count(*) AS advanced_pct
FROM people, unnest([build, '(all)']) labels(version), generate_series(0, 101) buckets(b)
GROUP BY app, version, b HAVING version = '(all)' OR count(*) >= 30
