-- Users and installs per business day over all shards, which the stream converges to.
-- uses: flat_events
SELECT app, event_day AS day, count(DISTINCT user_pseudo_id) AS dau,
  count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_open') AS new_users
FROM flat_events WHERE human AND user_pseudo_id IS NOT NULL GROUP BY ALL
