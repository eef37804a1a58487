-- The verdict per blocked user and business day over all shards, which the stream converges to.
-- uses: flat_events
SELECT app, user_pseudo_id, event_day AS day,
  count(*) FILTER (event_name = 'purchase_anomaly' AND reason = 'bad_apk_cert') AS cert_events,
  count(*) FILTER (event_name = 'purchase_anomaly'
    AND reason IN ('bad_orderid', 'dup_orderid', 'no_price')) AS forgery_events,
  count(*) FILTER (event_name = 'purchase') AS purchases,
  CASE WHEN forgery_events > 0 THEN 'known_bad' WHEN purchases > 0 THEN 'false_pos'
    ELSE 'unknown' END AS verdict
FROM (SELECT DISTINCT app, user_pseudo_id, event_timestamp, event_day, event_name, reason
  FROM flat_events)
WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id, event_day HAVING cert_events > 0
