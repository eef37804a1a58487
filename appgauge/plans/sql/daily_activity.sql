-- The stored daily rows after refreshes on 2025-02-20 and 2025-03-20.
-- uses: flat_events
WITH runs AS (
  SELECT today, app, event_day AS day, count(DISTINCT user_pseudo_id) AS dau,
    count(DISTINCT user_pseudo_id) FILTER (first_touch_day = event_day) AS new_users,
    count(*) FILTER (event_name = 'session_start') AS sessions,
    count(*) FILTER (event_name = 'app_exception') AS exceptions,
    count(*) FILTER (event_name = 'ad_impression') AS ad_impressions,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(*) FILTER (event_name = 'app_remove') AS uninstalls
  FROM flat_events JOIN (VALUES (DATE '2025-02-20'), (DATE '2025-03-20')) run(today)
    ON table_date BETWEEN today - 46 AND today AND event_day BETWEEN today - 45 AND today
  WHERE preferred AND human AND app IN (SELECT app FROM app_registry WHERE has_export)
  GROUP BY ALL
)
SELECT * EXCLUDE (today), sessions / nullif(dau, 0) AS sessions_per_user,
  ad_impressions / nullif(dau, 0) AS ads_per_user,
  EXISTS (FROM flat_events e WHERE e.app = runs.app AND e.table_date = runs.day
    AND e.is_intraday AND e.preferred) AS provisional
FROM runs WHERE today = DATE '2025-03-20' OR day < DATE '2025-03-20' - 45
