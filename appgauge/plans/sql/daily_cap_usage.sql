-- uses: settled_events
SELECT app, views, count(*) AS user_days, count(*) / sum(count(*)) OVER (PARTITION BY app) AS share,
  views >= 5 AS at_cap
FROM (SELECT app, count(*) AS views FROM settled_events
  WHERE event_name = 'ad_impression' AND placement = 'gem_ad' AND result = 'earned'
    AND user_pseudo_id IS NOT NULL
  GROUP BY app, user_pseudo_id, table_date)
GROUP BY app, views
