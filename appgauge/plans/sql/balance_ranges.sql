-- uses: flat_events
SELECT app, event_day AS day, user_pseudo_id,
  row_number() OVER (PARTITION BY app, event_day
    ORDER BY max(balance) DESC, user_pseudo_id)::INT AS place,
  count(*) AS spends, min(balance) AS low, max(balance) AS high,
  min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
FROM flat_events
WHERE event_name = 'spend_virtual_currency' AND user_pseudo_id IS NOT NULL AND balance IS NOT NULL
GROUP BY app, event_day, user_pseudo_id QUALIFY place <= 15
