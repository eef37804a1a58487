-- uses: listed_apps, revenue_reconciliation, spend_allocation, daily_account_spend, listed_activity
WITH earned AS (
  SELECT coalesce(r.app, '_total') AS app, sum(ad_krw) AS ads, sum(purchase_krw) AS sales
  FROM revenue_reconciliation r WHERE day BETWEEN '2025-02-20' AND '2025-03-20'
  GROUP BY ROLLUP (r.app)
), spent AS (
  SELECT app, sum(cost) AS paid FROM spend_allocation GROUP BY app
  UNION ALL SELECT '_total', sum(cost) FROM daily_account_spend
  WHERE day BETWEEN '2025-02-20' AND '2025-03-20'
), joined AS (
  SELECT coalesce(a.app, '_total') AS app,
    coalesce(sum(new_users) FILTER (day BETWEEN '2025-02-20' AND '2025-03-20'), 0)::BIGINT AS people
  FROM listed_activity a GROUP BY ROLLUP (a.app)
)
SELECT app, coalesce(paid, 0)::BIGINT AS spend, coalesce(ads, 0) AS ad_krw,
  coalesce(sales, 0) AS purchase_krw,
  ad_krw + purchase_krw - spend AS profit_krw,
  CASE WHEN spend > 0 THEN (ad_krw + purchase_krw) / spend END AS roas,
  people AS new_users, CASE WHEN spend > 0 AND people > 0
    THEN spend / people END AS spend_per_new_user
FROM (SELECT app FROM listed_apps UNION SELECT unnest(['_other', '_unassigned', '_total']))
LEFT JOIN earned USING (app) LEFT JOIN spent USING (app) LEFT JOIN joined USING (app)
