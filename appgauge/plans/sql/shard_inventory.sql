-- uses: flat_events
SELECT app, table_date, is_intraday, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
  max(event_timestamp) AS last_ts, NOT bool_or(preferred) AS superseded,
  max(table_date) FILTER (NOT is_intraday) OVER (PARTITION BY app) AS latest_final
FROM flat_events GROUP BY app, table_date, is_intraday
