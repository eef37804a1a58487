-- Each user's first final shard with a first_open, their active dates and the app's last date.
-- uses: settled_events
SELECT * FROM (
  SELECT app, user_pseudo_id, min(table_date) FILTER (event_name = 'first_open') AS cohort_day,
    list(DISTINCT table_date) AS dates, max(max(table_date)) OVER (PARTITION BY app) AS last_day
  FROM settled_events GROUP BY app, user_pseudo_id)
WHERE user_pseudo_id IS NOT NULL AND cohort_day IS NOT NULL
