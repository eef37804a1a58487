-- Every purchase event of the three kinds, with the first price that its fields give.
-- uses: flat_events
WITH fields AS (
  SELECT e.*, paywall_sku, nullif(upper(currency), '') AS code, device_model IS NOT DISTINCT
  FROM 'TD-100' AS is_test,
    coalesce(list_filter(params, lambda p: p.key = 'order_id')[1].string,
      list_filter(params, lambda p: p.key = 'order')[1].string) AS order_id,
    list_filter(params, lambda p: p.key = 'transaction_id')[1].string AS transaction_id,
    coalesce(nullif(coalesce(list_filter(params, lambda p: p.key = 'sku')[1].string, product_id,
      list_filter(params, lambda p: p.key = 'id')[1].string), ''), paywall_sku) AS sku,
    list_filter(params, lambda p: p.key = 'micros')[1].as_count AS micros,
    list_filter(params, lambda p: p.key = 'won')[1].as_count AS won,
    list_filter(params, lambda p: p.key = 'web')[1].whole AS web,
    list_filter(params, lambda p: p.key = 'debug_event')[1].whole AS debug_event, sku_prices
  FROM flat_events e LEFT JOIN app_registry USING (app)
  WHERE event_name IN ('purchase', 'iap_purchase', 'paywall_buy')
), listed AS (
  SELECT *, CASE WHEN country = 'South Korea'
    THEN list_filter(sku_prices, lambda p: p.sku = fields.sku)[1].krw
    ELSE list_filter(sku_prices, lambda p: p.sku = fields.sku)[1].usd END AS list_price
  FROM fields
)
SELECT *, CASE WHEN amount <> 0 AND code IS NOT NULL
  THEN {'rule': 'value', 'code': code, 'sum': amount}
  WHEN micros <> 0 AND code IS NOT NULL
    THEN {'rule': 'micros', 'code': code, 'sum': micros / 1000000}
  WHEN won <> 0 THEN {'rule': 'won', 'code': 'KRW', 'sum': won::DOUBLE}
  WHEN list_price <> 0 AND isfinite(list_price)
    THEN {'rule': 'list', 'code': if(country = 'South Korea', 'KRW', 'USD'),
      'sum': list_price} END AS price
FROM listed
