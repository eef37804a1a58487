-- Each app's figures for its latest intraday shard.
-- uses: live_events
SELECT app, table_date AS shard_date, count(*) AS shard_events,
  count(DISTINCT user_pseudo_id) FILTER (human) AS users,
  count(DISTINCT user_pseudo_id) FILTER (human AND event_name = 'first_open') AS new_users,
  count(DISTINCT user_pseudo_id) FILTER (human
    AND first_touch_day = '2025-03-20') AS first_touch_today,
  count(*) FILTER (human AND event_name = 'purchase') AS purchases,
  count(*) FILTER (human AND event_name = 'app_exception') AS exceptions,
  count(DISTINCT user_pseudo_id) FILTER (human
    AND starts_with(event_name, 'city_')) AS late_game_users,
  count(*) FILTER (human AND event_name = 'city_enter') AS late_game_entries,
  count(DISTINCT user_pseudo_id) FILTER (human AND event_name = 'city_complete') AS late_game_done,
  min(event_timestamp) FILTER (human) AS first_ts, max(event_timestamp) FILTER (human) AS last_ts
FROM live_events GROUP BY app, table_date
