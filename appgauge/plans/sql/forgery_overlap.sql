-- uses: flat_events
WITH people AS (
  SELECT app, bool_or(event_name = 'purchase_anomaly') AS forges,
    bool_or(event_name = 'purchase') AS pays,
    count(*) FILTER (event_name = 'purchase_anomaly' AND reason = 'bad_orderid') > 0 AS bad_order,
    count(*) FILTER (event_name = 'purchase_anomaly' AND reason = 'no_price') > 0 AS no_price,
    count(*) FILTER (event_name = 'ad_impression') AS ads
  FROM flat_events WHERE NOT is_intraday AND user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
)
SELECT app, pair, count(*) FILTER (a AND NOT b) AS only_a, count(*) FILTER (b AND NOT a) AS only_b,
  count(*) FILTER (a AND b) AS in_both, count(*) FILTER (NOT a AND NOT b) AS in_neither,
  avg(ads) FILTER (a) AS mean_ads_a, avg(ads) FILTER (b AND NOT a) AS mean_ads_only_b,
  avg(ads) FILTER (NOT a AND NOT b) AS mean_ads_neither
FROM people, LATERAL (VALUES ('forger_payer', forges, pays),
  ('orderid_price', bad_order, no_price)) pairs(pair, a, b)
GROUP BY app, pair
