-- uses: flat_events
SELECT app, table_date, count(DISTINCT user_pseudo_id) AS any_users,
  count(DISTINCT user_pseudo_id) FILTER (NOT is_intraday) AS final_users,
  count(DISTINCT user_pseudo_id) FILTER (is_intraday) AS intraday_users
FROM flat_events WHERE human AND event_name = 'first_open' AND table_date >= '2025-03-12'
GROUP BY ALL
