-- uses: live_events
WITH asked AS (
  SELECT app, country AS origin, user_pseudo_id, result,
    count(*) OVER (PARTITION BY app, country) < 10 AS is_small
  FROM live_events WHERE human AND event_name = 'ad_impression'
)
SELECT app, if(is_small, '(other)', origin) AS country,
  count(DISTINCT origin) FILTER (is_small) AS lumped,
  count(*) AS requests, count(*) FILTER (result = 'earned') AS earned,
  count(*) FILTER (result = 'dismissed') AS dismissed, count(*) FILTER (result = 'no_ad') AS no_ad,
  count(*) FILTER (result = 'failed') AS failed,
  count(DISTINCT (origin, user_pseudo_id)) FILTER (user_pseudo_id IS NOT NULL) AS users,
  100 * earned / nullif(earned + dismissed, 0) AS finish_pct,
  100 * (no_ad + failed) / requests AS supply_pct
FROM asked GROUP BY app, country
