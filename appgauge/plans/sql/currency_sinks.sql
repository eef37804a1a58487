-- uses: settled_events
WITH spends AS (
  SELECT app, user_pseudo_id, coalesce(reason, '(none)') AS reason,
    coalesce(list_filter(params, lambda p: p.key = 'value')[1].as_count, 0) AS spent
  FROM settled_events WHERE event_name = 'spend_virtual_currency'
)
SELECT app, reason, count(*) AS events, count(DISTINCT user_pseudo_id) AS users,
  sum(spent)::BIGINT AS amount,
  floor(sum(spent) / count(*))::BIGINT AS per_event
FROM spends GROUP BY app, reason
