-- Every amount that counts as revenue, with its value in won.
-- uses: ad_revenue_by_name, hand_ledger, daily_store_sales, pending_manual_orders
-- uses: primary_purchases, event_revenue, uncovered_refunds, report_reach
-- uses: listed_apps, package_owners, conversion_rates
WITH amounts AS (
  SELECT coalesce((SELECT min(app) FROM listed_apps WHERE list_contains(ad_names, ad_name)),
    '_other') AS app,
    day, 'USD' AS currency, usd AS amount, 'ads' AS kind, false AS from_events
  FROM ad_revenue_by_name
  UNION ALL
  SELECT 'harbor', day, currency, amount, 'ads', false FROM hand_ledger
  WHERE series = 'ad_revenue' AND day NOT IN (SELECT day FROM ad_revenue_by_name)
  UNION ALL
  SELECT coalesce(owner, '_other'), day, currency, net, 'pre_tax', false
  FROM daily_store_sales LEFT JOIN package_owners USING (package_id)
  UNION ALL
  SELECT app, day, currency, earn, 'earned', false FROM pending_manual_orders
  UNION ALL
  SELECT 'harbor', day, currency, amount, 'list', source = 'events'
  FROM primary_purchases, report_reach
  WHERE day > reported_until OR NOT list_contains(report_months, strftime(day, '%Y%m'))
  UNION ALL
  SELECT app, day, currency, amount, 'list', true FROM event_revenue, report_reach
  WHERE day > reported_until
  UNION ALL
  SELECT app, day, currency, -amount, 'list', false FROM uncovered_refunds
)
SELECT amounts.*, coalesce(rate_source, 'missing') = 'missing' AS lacks_rate,
  amount * coalesce(CASE kind WHEN 'list' THEN net_rate WHEN 'pre_tax' THEN rate * 0.85
    ELSE rate END, 0) AS krw
FROM amounts LEFT JOIN conversion_rates r
  ON r.currency = amounts.currency AND day >= valid_from AND day < valid_before
