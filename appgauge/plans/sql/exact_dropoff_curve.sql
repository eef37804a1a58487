-- The drop-off curve with every user's contribution in place of the estimated median.
-- uses: settled_events
WITH arrivals AS (
  SELECT app, if(event_name = 'city_enter', 0, deci) AS mark, user_pseudo_id,
    min(days_since_enter) AS elapsed
  FROM settled_events WHERE user_pseudo_id IS NOT NULL
    AND (event_name = 'city_enter' OR event_name = 'city_progress_deci' AND deci BETWEEN 1 AND 50)
  GROUP BY ALL
), marks AS (
  SELECT app, mark, count(*) AS users, list(elapsed) FILTER (elapsed IS NOT NULL) AS contributions
  FROM arrivals WHERE mark > 0 GROUP BY ALL
  UNION ALL
  SELECT app, 0, count(*) FILTER (mark = 0), [0] FROM arrivals GROUP BY app
)
SELECT app, mark, users,
  100 * users / arg_min(users, mark) FILTER (users > 0) OVER (PARTITION BY app) AS pct_of_start,
  100 * (lag(users) OVER along - users) / nullif(lag(users) OVER along, 0) AS drop_pct,
  contributions
FROM marks WINDOW along AS (PARTITION BY app ORDER BY mark)
