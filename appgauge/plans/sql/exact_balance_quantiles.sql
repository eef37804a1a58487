-- Every player's peak balance, in place of the estimated quantiles.
-- uses: settled_events
SELECT app, count(*) AS users, max(peak) AS max_balance, list(peak) AS contributions
FROM (SELECT app, max(balance) AS peak FROM settled_events
  WHERE event_name = 'spend_virtual_currency' AND user_pseudo_id IS NOT NULL
  GROUP BY app, user_pseudo_id)
WHERE peak IS NOT NULL GROUP BY app
