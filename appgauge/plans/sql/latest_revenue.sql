-- uses: listed_apps, revenue_reconciliation
SELECT shown.app, shown.day, coalesce(sum(r.ad_krw), 0) AS ad_krw,
  coalesce(sum(r.purchase_krw), 0) AS purchase_krw,
  coalesce(sum(r.ad_krw + r.purchase_krw), 0) AS revenue_krw,
  coalesce(bool_or(r.provisional), false) AS provisional
FROM (
  SELECT app, unnest([DATE '2025-03-19', DATE '2025-03-20']) AS day
  FROM (SELECT app FROM listed_apps UNION SELECT unnest(['_other', '_total']))
) shown
LEFT JOIN revenue_reconciliation r ON shown.app IN (r.app, '_total') AND r.day = shown.day
GROUP BY shown.app, shown.day
