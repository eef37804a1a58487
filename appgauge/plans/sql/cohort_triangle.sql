-- uses: install_cohorts
SELECT app, cohort_day, n::INT AS day_n, count(*) AS base,
  CASE WHEN cohort_day + n::INT <= last_day
    THEN count(*) FILTER (list_contains(dates, cohort_day + n::INT)) END AS retained,
  100 * retained / base AS pct
FROM install_cohorts, generate_series(1, 30) days(n) GROUP BY app, cohort_day, n, last_day
