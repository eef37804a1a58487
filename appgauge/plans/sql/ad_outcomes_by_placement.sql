-- uses: live_events
SELECT app, label AS placement, is_total, count(*) AS requests,
  count(*) FILTER (result = 'earned') AS earned,
  count(*) FILTER (result = 'dismissed') AS dismissed, count(*) FILTER (result = 'no_ad') AS no_ad,
  count(*) FILTER (result = 'failed') AS failed, count(DISTINCT user_pseudo_id) AS viewers,
  100 * earned / nullif(earned + dismissed, 0) AS finish_pct,
  100 * (no_ad + failed) / requests AS supply_pct
FROM live_events e,
  LATERAL (VALUES (coalesce(nullif(e.placement, ''), '(none)'), false),
    ('(all)', true)) labels(label, is_total)
WHERE human AND event_name = 'ad_impression' GROUP BY app, label, is_total
