-- The real custom purchases of the preferred shards, with forged ones left without a price.
-- uses: priced_purchases
SELECT app, user_pseudo_id, event_timestamp, event_name, order_id, sku, table_date, event_day,
  CASE WHEN order_id <> '' AND NOT regexp_full_match(order_id,
    'GPA\.[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{5}(\.\.[0-9]+)?')
    THEN 'forged' ELSE coalesce(price.rule, 'unpriced') END AS price_rule,
  if(price_rule = 'forged', NULL, price.code) AS currency,
  if(price_rule = 'forged', NULL, price.sum) AS amount
FROM priced_purchases
WHERE preferred AND NOT is_test AND debug_event IS NULL AND (event_name = 'iap_purchase'
  OR event_name = 'paywall_buy' AND paywall_sku IS NOT NULL AND result = 'ok' AND web IS NULL)
