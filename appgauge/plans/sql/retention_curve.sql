-- uses: install_cohorts
SELECT app, n::INT AS day_n, count(*) FILTER (cohort_day + n::INT <= last_day) AS base,
  count(*) FILTER (list_contains(dates, cohort_day + n::INT)) AS retained,
  100 * retained / nullif(base, 0) AS pct
FROM install_cohorts, generate_series(1, 30) days(n) GROUP BY app, n
