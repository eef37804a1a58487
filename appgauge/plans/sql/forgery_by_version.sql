-- uses: flat_events
WITH people AS (
  SELECT app, arg_min(e.version, (event_timestamp, e.version)) AS version,
    count(*) FILTER (event_name = 'purchase_anomaly') AS forged,
    count(*) FILTER (event_name = 'purchase') AS paid
  FROM flat_events e WHERE NOT is_intraday AND user_pseudo_id IS NOT NULL
  GROUP BY app, user_pseudo_id
)
SELECT app, version, count(*) AS users, count(*) FILTER (forged > 0) AS forgers,
  sum(forged)::BIGINT AS forged_events, count(*) FILTER (paid > 0) AS payers,
  sum(paid)::BIGINT AS purchase_events, 100 * forgers / users AS forger_pct
FROM people WHERE version IS NOT NULL GROUP BY app, version HAVING users >= 30
