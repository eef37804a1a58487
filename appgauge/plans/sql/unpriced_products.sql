-- uses: custom_purchases
SELECT app, sku, count(*) AS orders, max(event_day) AS last_day
FROM custom_purchases WHERE price_rule = 'unpriced' GROUP BY ALL
