-- Each day's latest account totals, and how often they were restated.
-- uses: spend_lines
WITH applied AS (
  SELECT day, rounded, lead(line_id) OVER in_order IS NULL AS wins,
    rounded <> lag(rounded) OVER in_order AS restates
  FROM spend_lines WHERE grain = 'account' AND rounded >= 0
  WINDOW in_order AS (PARTITION BY account_id, day ORDER BY line_id)
)
SELECT day, (sum(rounded) FILTER (wins))::BIGINT AS cost, count(*) FILTER (wins) AS accounts,
  count(*) FILTER (restates) AS restatements
FROM applied GROUP BY day
