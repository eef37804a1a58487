-- uses: flat_events
WITH kept AS (
  SELECT *, max(event_day) OVER (PARTITION BY app) AS last_day FROM flat_events
  WHERE preferred AND human AND table_date BETWEEN '2025-02-02' AND '2025-03-20'
    AND event_day BETWEEN '2025-02-03' AND '2025-03-20'
)
SELECT app, first_touch_day AS cohort_day, day_n, count(DISTINCT user_pseudo_id) AS base,
  CASE WHEN first_touch_day + day_n <= last_day
    THEN count(DISTINCT user_pseudo_id) FILTER (event_day = first_touch_day + day_n) END
      AS retained,
  CASE WHEN first_touch_day + day_n <= last_day
    THEN count(DISTINCT user_pseudo_id) FILTER (event_day >= first_touch_day + day_n) END AS rolling
FROM kept, unnest([1, 3, 7, 14, 30]) days(day_n)
WHERE user_pseudo_id IS NOT NULL AND first_touch_day BETWEEN '2025-02-03' AND '2025-03-20'
GROUP BY app, first_touch_day, day_n, last_day
