-- uses: custom_purchases
SELECT app, event_day AS day, count(*) AS orders, count(DISTINCT user_pseudo_id) AS users
FROM custom_purchases WHERE price_rule = 'forged' GROUP BY ALL
