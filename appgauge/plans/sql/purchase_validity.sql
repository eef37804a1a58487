-- uses: flat_events
SELECT app, count(*) FILTER (event_name = 'purchase') AS purchases,
  count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS payers,
  count(*) FILTER (event_name = 'purchase_anomaly') AS forged,
  count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase_anomaly') AS forgers,
  forged / count(*) AS forged_share
FROM flat_events WHERE NOT is_intraday AND event_name IN ('purchase', 'purchase_anomaly')
GROUP BY app
