-- The true counts that the sketches estimate.
-- uses: settled_events
WITH seen AS (
  SELECT DISTINCT app, table_date, user_pseudo_id FROM settled_events
  WHERE user_pseudo_id IS NOT NULL
), days AS (
  SELECT app, unnest(generate_series(min(table_date), max(table_date), INTERVAL 1 DAY))::DATE AS day
  FROM seen GROUP BY app
)
SELECT days.app, day, count(*) FILTER (table_date = day) AS dau,
  count(DISTINCT user_pseudo_id) FILTER (table_date > day - 7) AS wau,
  count(DISTINCT user_pseudo_id) AS total_users
FROM days JOIN seen ON seen.app = days.app AND table_date <= day
GROUP BY ALL
