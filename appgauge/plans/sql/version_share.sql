-- uses: flat_events
WITH shown AS (
  SELECT app, coalesce(nullif(version, ''), '(none)') AS label,
    count(DISTINCT user_pseudo_id) AS users
  FROM flat_events
  WHERE preferred AND human AND user_pseudo_id IS NOT NULL
    AND table_date BETWEEN '2025-03-13' AND '2025-03-20'
      AND event_day BETWEEN '2025-03-14' AND '2025-03-20'
  GROUP BY app, label QUALIFY row_number() OVER (PARTITION BY app ORDER BY users DESC, label) <= 12
)
SELECT app, label AS version, users, users / sum(users) OVER (PARTITION BY app) AS share_of_shown
FROM shown
