-- uses: settled_events
SELECT app, step_no, label AS step, count(DISTINCT user_pseudo_id) FILTER (did) AS users,
  100 * users / count(DISTINCT user_pseudo_id) AS pct
FROM settled_events, LATERAL (VALUES (1, 'active', true),
  (2, 'shop', event_name = 'ad_impression' AND placement = 'gem_ad'),
  (3, 'spent', event_name = 'spend_virtual_currency'),
  (4, 'tried', event_name IN ('purchase', 'purchase_failed', 'purchase_anomaly')),
  (5, 'paid', event_name = 'purchase')) steps(step_no, label, did)
WHERE user_pseudo_id IS NOT NULL GROUP BY app, step_no, label
