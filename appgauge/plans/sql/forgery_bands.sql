-- uses: flat_events
SELECT app, CASE WHEN n = 1 THEN '1' WHEN n <= 3 THEN '2-3' WHEN n <= 10 THEN '4-10' WHEN n <= 50
  THEN '11-50'
    ELSE '51+' END AS band, count(*) AS users, sum(n)::BIGINT AS events
FROM (SELECT app, count(*) AS n FROM flat_events
  WHERE NOT is_intraday AND event_name = 'purchase_anomaly' AND user_pseudo_id IS NOT NULL
  GROUP BY app, user_pseudo_id)
GROUP BY ALL
