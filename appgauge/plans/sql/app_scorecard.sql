-- uses: listed_apps, listed_activity, app_data_status, cohort_retention, revenue_reconciliation
WITH audience AS (
  SELECT app, max(dau) FILTER (day = '2025-03-19') AS last_dau,
    coalesce(sum(new_users) FILTER (day BETWEEN '2025-03-13' AND '2025-03-19'),
      0)::BIGINT AS new_7d,
    sum(dau) FILTER (day BETWEEN '2025-02-18' AND '2025-03-19') AS user_days
  FROM listed_activity GROUP BY app
), pooled AS (
  SELECT app, sum(retained) FILTER (day_n = 1) / sum(base) FILTER (day_n = 1) AS d1,
    sum(retained) FILTER (day_n = 7) / sum(base) FILTER (day_n = 7) AS d7
  FROM cohort_retention SEMI JOIN (FROM app_registry WHERE has_export) USING (app)
  WHERE retained IS NOT NULL AND (day_n = 1 AND cohort_day BETWEEN '2025-03-05' AND '2025-03-18'
    OR day_n = 7 AND cohort_day BETWEEN '2025-02-11' AND '2025-03-12')
  GROUP BY app
), earned AS (
  SELECT app, coalesce(sum(ad_krw + purchase_krw), 0) AS revenue_krw,
    list(coalesce(ad_krw + purchase_krw, 0) ORDER BY day) AS trend
  FROM (SELECT app, DATE '2025-02-18' + d::INT AS day FROM listed_apps, range(30) offsets(d))
  LEFT JOIN revenue_reconciliation USING (app, day) GROUP BY app
)
SELECT app, row_number() OVER (ORDER BY revenue_krw DESC, coalesce(last_dau, 0) DESC,
  app)::INT AS place,
  last_dau AS dau, new_7d, total_users, d1, d7, revenue_krw, trend,
  revenue_krw / nullif(user_days, 0) AS arpdau
FROM earned JOIN app_data_status USING (app)
LEFT JOIN audience USING (app) LEFT JOIN pooled USING (app)
