-- uses: settled_events
SELECT app, coalesce(e.reason, '(none)') AS reason, count(*) AS events,
  count(DISTINCT user_pseudo_id) AS users
FROM settled_events e WHERE event_name = 'purchase_anomaly' GROUP BY ALL
