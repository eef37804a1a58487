-- uses: flat_events
SELECT app,
  CASE WHEN NOT has_export THEN 'no_export'
    WHEN bool_or(table_date BETWEEN '2025-02-02' AND '2025-03-20') THEN 'ok'
      ELSE 'no_data' END AS status,
  max(table_date) FILTER (NOT is_intraday) AS last_final,
  CASE WHEN bool_or(human) THEN count(DISTINCT user_pseudo_id) FILTER (human) END AS total_users,
  min(event_date) FILTER (human) AS first_event_date
FROM app_registry LEFT JOIN flat_events USING (app) GROUP BY app, has_export
