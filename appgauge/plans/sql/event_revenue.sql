-- The other apps' stored purchase revenue after syncs on 2025-03-01 and 2025-03-20.
-- uses: priced_purchases, custom_purchases, listed_apps
WITH sums AS (
  SELECT today, app, event_day AS day, code, source, round(sum(amount::DECIMAL(28, 8)), 2) AS total
  FROM (
    SELECT app, table_date, event_day, code, amount, 'standard' AS source FROM priced_purchases
    WHERE preferred AND event_name = 'purchase' AND NOT is_test
    UNION ALL SELECT app, table_date, event_day, currency, amount, 'custom' FROM custom_purchases)
  JOIN (VALUES (DATE '2025-03-01', 30), (DATE '2025-03-20', 20)) run(today, back)
    ON table_date BETWEEN today - back - 1 AND today AND event_day BETWEEN today - back AND today
  WHERE code IS NOT NULL AND app IN (SELECT app FROM listed_apps
    WHERE has_export AND app <> 'harbor')
  GROUP BY today, app, event_day, code, source HAVING total > 0
)
SELECT app, day, code AS currency, total::DECIMAL(18, 2) AS amount, source FROM sums
WHERE today = DATE '2025-03-20' OR day < DATE '2025-03-20' - 20
QUALIFY source = 'standard' OR NOT bool_or(source = 'standard') OVER (PARTITION BY app, day)
