-- The key figures of each app's in-depth report.
-- uses: settled_events, retention_curve
WITH audience AS (
  SELECT app, last_day, count(DISTINCT user_pseudo_id) FILTER (table_date = last_day) AS dau,
    count(DISTINCT user_pseudo_id) FILTER (table_date >= last_day - 6) AS wau,
    count(DISTINCT user_pseudo_id) FILTER (table_date >= last_day - 6
      AND event_name = 'first_open') AS new_7d,
    count(DISTINCT user_pseudo_id) AS total_users
  FROM (SELECT *, max(table_date) OVER (PARTITION BY app) AS last_day FROM settled_events)
  GROUP BY ALL
)
SELECT audience.*, coalesce(d1.base, 0) AS d1_base, d1.pct AS d1_pct,
  coalesce(d7.base, 0) AS d7_base,
  d7.pct AS d7_pct, coalesce(d30.base, 0) AS d30_base, d30.pct AS d30_pct
FROM audience
LEFT JOIN retention_curve d1 ON d1.app = audience.app AND d1.day_n = 1
LEFT JOIN retention_curve d7 ON d7.app = audience.app AND d7.day_n = 7
LEFT JOIN retention_curve d30 ON d30.app = audience.app AND d30.day_n = 30
