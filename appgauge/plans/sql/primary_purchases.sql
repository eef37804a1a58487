-- The ledger's purchases after syncs on 2025-03-01 and 2025-03-20.
-- uses: flat_events, hand_ledger
WITH synced AS (
  SELECT today, event_day AS day, upper(e.currency) AS code,
    round(sum(e.amount::DECIMAL(28, 8)), 2) AS total
  FROM flat_events e
  JOIN (VALUES (DATE '2025-03-01', 60), (DATE '2025-03-20', 20)) run(today, back)
    ON table_date BETWEEN today - back - 1 AND today AND event_day BETWEEN today - back AND today
  WHERE app = 'harbor' AND preferred AND event_name = 'purchase' AND e.currency <> ''
  GROUP BY today, event_day, code HAVING total > 0
  QUALIFY today = max(today) OVER (PARTITION BY event_day)
), by_hand AS (
  SELECT day, currency, amount, 'manual' AS source FROM hand_ledger WHERE series = 'purchases'
)
SELECT * FROM by_hand
UNION ALL
SELECT day, code, total::DECIMAL(18, 2), 'events' FROM synced
WHERE day NOT IN (SELECT day FROM by_hand)
