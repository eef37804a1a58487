-- uses: flat_events
SELECT app, table_date, is_intraday, count(DISTINCT user_pseudo_id) AS dau,
  count(DISTINCT user_pseudo_id) FILTER (event_name = 'first_open') AS new_users,
  is_intraday AND table_date = max(live_date) AS rising
FROM flat_events
WHERE human AND (is_intraday OR table_date BETWEEN '2025-02-02' AND '2025-03-19')
GROUP BY app, table_date, is_intraday
