-- uses: settled_events
SELECT app, table_date, count(*) FILTER (event_name = 'ad_impression') AS requests,
  count(*) FILTER (event_name = 'ad_impression' AND result = 'earned') AS earned,
  count(*) FILTER (event_name = 'ad_impression' AND result = 'dismissed') AS dismissed,
  count(*) FILTER (event_name = 'ad_impression'
    AND result IN ('no_ad', 'failed')) AS supply_failures,
  count(DISTINCT user_pseudo_id) FILTER (event_name = 'ad_impression') AS viewers,
  count(DISTINCT user_pseudo_id) AS dau
FROM settled_events WHERE table_date BETWEEN '2025-02-02' AND '2025-03-19'
GROUP BY app, table_date HAVING requests > 0
