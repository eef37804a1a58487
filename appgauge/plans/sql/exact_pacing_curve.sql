-- The pacing curve with every user's contribution in place of the estimated median.
-- uses: settled_events
WITH arrivals AS (
  SELECT app, 'main' AS track, pct, user_pseudo_id, min(secs_since_install) AS elapsed
  FROM settled_events
  WHERE event_name = 'progress_pct' AND pct BETWEEN 1 AND 100
    AND table_date BETWEEN '2025-02-02' AND '2025-03-19'
  GROUP BY ALL
  UNION ALL
  SELECT app, 'late', pct, user_pseudo_id, min(days_since_enter) FROM settled_events
  WHERE event_name = 'city_progress_pct' AND pct IS NOT NULL GROUP BY ALL
)
SELECT app, track, pct, count(*) AS users,
  list(elapsed) FILTER (elapsed IS NOT NULL) AS contributions
FROM arrivals WHERE user_pseudo_id IS NOT NULL GROUP BY ALL
