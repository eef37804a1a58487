-- uses: listed_apps, revenue_reconciliation
SELECT shown.app, coalesce(sum(krw) FILTER (day = '2025-03-20'), 0) AS today_krw,
  coalesce(sum(krw) FILTER (day = '2025-03-19'), 0) AS yesterday_krw,
  coalesce(sum(krw) FILTER (day BETWEEN '2025-03-13' AND '2025-03-19'), 0) / 7 AS week_mean_krw,
  coalesce(sum(krw) FILTER (day BETWEEN '2025-02-19' AND '2025-03-20'), 0) AS last_30_krw,
  coalesce(sum(krw) FILTER (day BETWEEN '2025-03-01' AND '2025-03-20'), 0) AS month_krw,
  coalesce(sum(ad_krw) FILTER (day BETWEEN '2025-03-01' AND '2025-03-20'), 0) AS month_ad_krw,
  coalesce(sum(purchase_krw) FILTER (day BETWEEN '2025-03-01' AND '2025-03-20'),
    0) AS month_purchase_krw,
  coalesce(sum(krw) FILTER (day BETWEEN '2025-03-01' AND '2025-03-19'),
    0) / 19 * 31 AS projected_krw
FROM (SELECT app FROM listed_apps UNION SELECT unnest(['_other', '_total'])) shown
LEFT JOIN (SELECT *, ad_krw + purchase_krw AS krw FROM revenue_reconciliation) r
  ON shown.app IN (r.app, '_total')
GROUP BY shown.app
