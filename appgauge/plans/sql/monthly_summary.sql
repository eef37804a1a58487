-- uses: revenue_reconciliation, listed_activity
WITH days AS (
  SELECT unnest(generate_series(min(day), DATE '2025-03-20', INTERVAL 1 DAY))::DATE AS day
  FROM revenue_reconciliation
), earned AS (
  SELECT day, sum(ad_krw) AS ads, sum(purchase_krw) AS sales FROM revenue_reconciliation
  GROUP BY day
), measured AS (
  SELECT day, sum(dau) AS people, sum(new_users) AS joined FROM listed_activity GROUP BY day
)
SELECT date_trunc('month', day)::DATE AS month, coalesce(sum(ads), 0) AS ad_krw,
  coalesce(sum(sales), 0) AS purchase_krw,
  ad_krw + purchase_krw AS revenue_krw, avg(people) AS mean_dau, sum(joined)::BIGINT AS new_users,
  count(people) < count(*) AS dau_incomplete, max(day) >= DATE '2025-03-01' AS is_current
FROM days LEFT JOIN earned USING (day) LEFT JOIN measured USING (day) GROUP BY 1
