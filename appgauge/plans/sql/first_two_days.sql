-- Each new user's first 48 hours over all shards, which the stream converges to.
-- uses: staged_events
WITH started AS (
  SELECT *, min(event_timestamp) FILTER (event_name = 'first_open') OVER (PARTITION BY app,
    user_pseudo_id) AS t0
  FROM staged_events WHERE human AND user_pseudo_id IS NOT NULL
), moments AS (
  SELECT app, user_pseudo_id, t0, event_timestamp, event_name, bit_or(stages) AS bits,
    max(spine_stage) AS highest, coalesce(max(engagement_ms), 0) AS played
  FROM started WHERE event_timestamp BETWEEN t0 AND t0 + 172800000000 GROUP BY ALL
)
SELECT app, user_pseudo_id, t0, bit_or(bits) AS stage_mask, max(highest) AS far,
  sum(played)::BIGINT AS engaged_ms,
  bool_or(event_timestamp > t0 + 86400000000) AS returned,
  t0 <= epoch_us(TIMESTAMP '2025-03-18 09:00:00') AS mature
FROM moments GROUP BY app, user_pseudo_id, t0
