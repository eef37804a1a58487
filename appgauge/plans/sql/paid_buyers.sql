-- uses: listed_apps, daily_store_sales, pending_manual_orders
SELECT app, coalesce(sold, 0)::BIGINT AS report_orders,
  coalesce(refunded, 0)::BIGINT AS report_refunds,
  coalesce(typed_in, 0) AS pending_orders, report_orders + pending_orders AS buyers
FROM listed_apps
LEFT JOIN (SELECT package_id, sum(net_orders) AS sold, sum(refunds) AS refunded
  FROM daily_store_sales GROUP BY ALL) USING (package_id)
LEFT JOIN (SELECT app, count(*) AS typed_in FROM pending_manual_orders GROUP BY ALL) USING (app)
WHERE biz = 'paid'
