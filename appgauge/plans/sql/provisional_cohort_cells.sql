-- uses: flat_events
WITH people AS (
  SELECT app, live_date, min(table_date) FILTER (event_name = 'first_open') AS cohort_day,
    list(DISTINCT table_date) FILTER (is_intraday) AS return_days
  FROM flat_events
  WHERE human AND user_pseudo_id IS NOT NULL
    AND (is_intraday OR table_date BETWEEN live_date - 30 AND live_date)
  GROUP BY app, live_date, user_pseudo_id
), sized AS (
  SELECT *, count(*) OVER (PARTITION BY app, cohort_day) AS base FROM people
  WHERE cohort_day IS NOT NULL
)
SELECT app, cohort_day, return_day, base, count(*) AS returned, 100 * count(*) / base AS pct,
  return_day = live_date AS rising
FROM sized, unnest(return_days) r(return_day) GROUP BY app, cohort_day, return_day, base, live_date
