-- uses: install_cohorts, listed_apps, revenue_reconciliation, spend_allocation
WITH shares AS (
  SELECT app, day, (ad_krw + purchase_krw) / users AS share
  FROM revenue_reconciliation JOIN (
    SELECT app, table_date AS day, count(DISTINCT user_pseudo_id) AS users
    FROM settled_events GROUP BY ALL) USING (app, day)
  WHERE users > 0
), cells AS (
  SELECT app, cohort_day, n::INT AS day_n, cohort_day + n::INT AS day, count(*) AS base,
    count(*) FILTER (list_contains(dates, cohort_day + n::INT)) AS active
  FROM install_cohorts SEMI JOIN listed_apps USING (app), generate_series(0, 30) days(n)
  WHERE cohort_day + n::INT <= last_day GROUP BY app, cohort_day, n
), earned AS (
  SELECT app, cohort_day, day_n, base, active,
    sum(active * coalesce(share, 0)) OVER (PARTITION BY app, cohort_day ORDER BY day_n)
      AS revenue_krw
  FROM cells LEFT JOIN shares USING (app, day)
)
SELECT earned.*, revenue_krw / base AS ltv, cost AS spend, cost / base AS cpi,
  CASE WHEN cost > 0 THEN revenue_krw / cost END AS recovered
FROM earned LEFT JOIN spend_allocation s ON s.app = earned.app AND s.day = cohort_day
