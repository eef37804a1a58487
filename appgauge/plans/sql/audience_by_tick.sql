-- The users of the 30 minutes before each five-minute tick, which the stream converges to.
-- uses: flat_events
WITH people AS (
  SELECT app, user_pseudo_id, event_timestamp, event_day, event_name
  FROM flat_events WHERE human AND user_pseudo_id IS NOT NULL
), ticks AS (
  SELECT app, tick_ts, (make_timestamp(tick_ts - 1) + INTERVAL 9 HOUR)::DATE AS day,
    count(DISTINCT user_pseudo_id) AS active_users
  FROM (SELECT *, (floor(event_timestamp / 300000000)::BIGINT + n) * 300000000 AS tick_ts
    FROM people, range(8) later(n))
  WHERE event_timestamp >= tick_ts - 1800000000 AND event_timestamp < tick_ts GROUP BY ALL
), arrivals AS (
  SELECT app, event_day AS day, min(event_timestamp) AS arrived,
    min(event_timestamp) FILTER (event_name = 'first_open') AS installed
  FROM people GROUP BY app, event_day, user_pseudo_id
)
SELECT app, tick_ts, day, active_users, count(*) FILTER (arrived < tick_ts) AS day_users,
  count(*) FILTER (installed < tick_ts) AS day_new_users
FROM ticks LEFT JOIN arrivals USING (app, day) GROUP BY ALL
