-- uses: distinct_voids, priced_purchases
WITH pairs AS (
  SELECT void_id, p.event_timestamp, p.event_name, p.event_day, p.is_test, p.price.code AS paid_in,
    round(p.price.sum::DECIMAL(28, 8), 2)::DECIMAL(18, 2) AS paid,
    abs(p.event_timestamp - v.purchase_time_millis * 1000) AS distance,
    CASE WHEN coalesce(p.order_id, p.transaction_id) = nullif(v.order_id, '') THEN 'order'
      WHEN distance < 600000000
        AND NOT regexp_full_match(coalesce(p.order_id, p.transaction_id, ''),
        'GPA\.[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{5}(\.\.[0-9]+)?') THEN 'time' END AS how
  FROM distinct_voids v JOIN priced_purchases p ON p.app = v.app
  WHERE distance < 86400000000 AND (p.event_name <> 'paywall_buy' OR p.result = 'ok')
), best AS (
  SELECT * FROM pairs WHERE how IS NOT NULL
  QUALIFY 1 = row_number() OVER (PARTITION BY void_id
    ORDER BY how, if(how = 'order', (event_name <> 'purchase')::INT, distance), event_timestamp,
    event_name,
      is_test, paid_in NULLS FIRST, paid NULLS FIRST)
)
SELECT void_id, app, coalesce(how, 'none') AS match_kind, event_timestamp, event_day, is_test,
  paid_in AS currency, paid AS amount
FROM distinct_voids LEFT JOIN best USING (void_id)
