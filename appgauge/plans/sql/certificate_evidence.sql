-- Each user's certificate evidence, of all time and of the unfinished day.
-- uses: settled_events, live_events
SELECT scope, app, user_pseudo_id,
  count(*) FILTER (event_name = 'purchase_anomaly' AND reason = 'bad_apk_cert') AS cert_events,
  count(*) FILTER (event_name = 'purchase_anomaly'
    AND reason IN ('bad_orderid', 'dup_orderid', 'no_price')) AS forgery_events,
  count(*) FILTER (event_name = 'purchase') AS purchases,
  CASE WHEN forgery_events > 0 THEN 'known_bad' WHEN purchases > 0 THEN 'false_pos'
    ELSE 'unknown' END AS verdict,
  arg_max(apk_cert, (event_timestamp, apk_cert)) AS cert,
  arg_max(e.version, (event_timestamp, e.version)) AS version
FROM (SELECT 'final' AS scope, * FROM settled_events UNION ALL SELECT 'live', * FROM live_events) e
WHERE user_pseudo_id IS NOT NULL GROUP BY scope, app, user_pseudo_id
