-- uses: settled_events
WITH people AS (
  SELECT app, if(bool_or(event_name = 'purchase_anomaly'), 'forger', 'normal') AS segment,
    bool_or(event_name = 'purchase') AS pays, count(*) FILTER (event_name = 'ad_impression') AS ads,
    count(DISTINCT event_date) AS dates, sum(engagement_ms) / 60000 AS played
  FROM settled_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
)
SELECT app, segment, count(*) AS users, count(*) FILTER (pays) AS payers,
  100 * payers / users AS pay_pct,
  avg(ads) AS mean_ads, avg(dates) AS mean_days, avg(played) AS mean_minutes
FROM people GROUP BY app, segment
