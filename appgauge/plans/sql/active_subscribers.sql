-- uses: flat_events
WITH from_events AS (
  SELECT app, count(DISTINCT user_pseudo_id) AS people FROM (
    SELECT *, list_filter(params, lambda p: p.key = subs.param)[1].string AS bought
    FROM app_registry JOIN flat_events USING (app) WHERE event_name = subs.event)
  WHERE DATE '2025-03-20' - event_day < coalesce(list_filter(subs.plans,
    lambda p: p.plan_name = bought)[1].plan_days, 0)
  GROUP BY app
), from_orders AS (
  SELECT app, count(*) AS typed_in
  FROM app_registry JOIN (SELECT *, plan_name AS bought FROM manual_orders) USING (package_id)
  WHERE kind = 'subscription'
    AND DATE '2025-03-20' - order_date < coalesce(list_filter(subs.plans,
      lambda p: p.plan_name = bought)[1].plan_days, 31)
  GROUP BY app
)
SELECT app, coalesce(people, 0) AS event_subscribers, coalesce(typed_in, 0) AS manual_subscribers,
  event_subscribers + manual_subscribers AS active
FROM app_registry LEFT JOIN from_events USING (app) LEFT JOIN from_orders USING (app)
WHERE subs IS NOT NULL
