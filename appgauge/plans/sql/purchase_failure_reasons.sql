-- uses: settled_events
WITH attempts AS (
  SELECT app, event_name, user_pseudo_id, product_id, coalesce(reason, '(none)') AS reason,
    unnest([CASE WHEN granted IN ('true', '1') THEN 'yes' WHEN granted IS NULL THEN '(none)'
      ELSE 'no' END,
      '(all)']) AS granted
  FROM settled_events WHERE event_name IN ('purchase_failed', 'purchase_anomaly')
)
SELECT app, event_name, reason, granted, count(*) AS events,
  count(DISTINCT user_pseudo_id) AS users,
  count(DISTINCT product_id) AS products
FROM attempts GROUP BY ALL
