-- Every session over all shards, which the stream converges to.
-- uses: flat_events
WITH moments AS (
  SELECT app, user_pseudo_id, session_id, event_timestamp, event_name,
    coalesce(max(engagement_ms), 0) AS played
  FROM flat_events WHERE human AND user_pseudo_id IS NOT NULL AND session_id IS NOT NULL
  GROUP BY ALL
)
SELECT app, user_pseudo_id, session_id, min(event_timestamp) AS first_ts,
  max(event_timestamp) AS last_ts, count(*) AS events,
  count(*) FILTER (event_name = 'ad_impression') AS ads, sum(played) / 60000 AS minutes,
  max(last_ts) OVER () - last_ts >= 1800000000 AS closed
FROM moments GROUP BY app, user_pseudo_id, session_id
