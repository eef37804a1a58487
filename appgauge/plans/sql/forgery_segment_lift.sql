-- uses: settled_events
WITH people AS (
  SELECT app, bool_or(event_name = 'purchase_anomaly') AS forges,
    max(pct) FILTER (event_name = 'progress_pct') AS best,
    bool_or(starts_with(event_name, 'city_')) AS inside
  FROM settled_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
)
SELECT app, segment, count(*) FILTER (belongs) AS users,
  count(*) FILTER (belongs AND forges) AS forgers,
  forgers / nullif(users, 0) AS rate, rate / nullif(count(*) FILTER (forges) / count(*), 0) AS lift
FROM people, LATERAL (VALUES ('all', true), ('progress_50', best >= 50),
  ('progress_90', best >= 90),
  ('progress_100', best >= 100), ('late_game', inside)) segments(segment, belongs)
GROUP BY app, segment
