-- uses: flat_events
WITH tagged AS (SELECT *, md5(user_pseudo_id)[:6] AS tag FROM flat_events)
(SELECT 'currency' AS trace, app, event_timestamp, tag, event_name, product_id, amount, reason,
  granted, version
 FROM tagged WHERE event_name = 'purchase' AND currency = 'KRW'
 QUALIFY 50 >= row_number() OVER (PARTITION BY app ORDER BY event_timestamp DESC, tag NULLS FIRST,
   product_id NULLS FIRST, amount NULLS FIRST, reason NULLS FIRST, granted NULLS FIRST,
   version NULLS FIRST))
UNION ALL
SELECT 'day', app, event_timestamp, tag, event_name, product_id, amount, reason, granted, version
FROM tagged WHERE event_name IN ('purchase', 'purchase_failed', 'purchase_anomaly')
  AND table_date BETWEEN '2025-03-15' AND '2025-03-17' AND country = 'South Korea'
    AND event_day = '2025-03-16'
