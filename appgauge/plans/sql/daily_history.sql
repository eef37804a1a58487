-- Every calendar day of each app, from its user-days alone.
-- uses: user_days
WITH users AS (
  SELECT app, min(table_date) AS first_date, list(table_date) AS dates,
    min(table_date) FILTER (first_opens > 0) AS cohort_day, sum(purchases) > 0 AS paid,
    sum(minutes) AS played
  FROM user_days GROUP BY app, user_pseudo_id
), days AS (
  SELECT app, max(table_date) AS last_date, list(DISTINCT table_date) FILTER (provisional) AS open,
    unnest(generate_series(min(table_date), max(table_date), INTERVAL 1 DAY))::DATE AS day
  FROM user_days GROUP BY app
)
SELECT app, day, coalesce(list_contains(open, day), false) AS provisional,
  count(*) FILTER (list_contains(dates, day)) AS dau,
  count(*) FILTER (first_date <= day) AS total_users,
  count(*) FILTER (cohort_day = day) AS installs,
  CASE WHEN day + 1 <= last_date
    THEN count(*) FILTER (cohort_day = day AND list_contains(dates, day + 1)) END AS d1,
  CASE WHEN day + 7 <= last_date
    THEN count(*) FILTER (cohort_day = day AND list_contains(dates, day + 7)) END AS d7,
  CASE WHEN day + 30 <= last_date
    THEN count(*) FILTER (cohort_day = day AND list_contains(dates, day + 30)) END AS d30,
  count(*) FILTER (cohort_day = day AND paid) AS payers,
  coalesce(sum(played) FILTER (cohort_day = day), 0) AS minutes
FROM days JOIN users USING (app) GROUP BY app, day, last_date, open
