-- uses: cheating_signals
SELECT app, signal, count(*) FILTER (hit) AS users,
  count(*) FILTER (hit AND first_day >= '2025-03-13') AS recent
FROM cheating_signals, LATERAL (VALUES ('clock_drift', clock_drift), ('pct_burst', pct_burst),
  ('fake_purchase', fake_purchase)) signals(signal, hit)
GROUP BY app, signal
