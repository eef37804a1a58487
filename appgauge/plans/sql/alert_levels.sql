-- Each app's cheats and its alert level.
-- uses: cheating_signals, certificate_triage
WITH apps AS (
  SELECT app, count(*) FILTER (clock_drift OR pct_burst OR fake_purchase) AS flagged,
    count(*) FILTER (clock_drift) AS drift_users, count(*) FILTER (pct_burst) AS burst_users,
    count(*) FILTER (fake_purchase) AS forging_users, sum(s.granted)::BIGINT AS granted,
    count(*) FILTER (first_day >= '2025-03-13'
      AND (clock_drift OR pct_burst OR fake_purchase)) AS recent,
    count(*) FILTER (first_day >= '2025-03-13') AS recent_base,
    coalesce(recent / nullif(recent_base, 0), 0) AS recent_rate,
    (SELECT count(*) FROM certificate_triage t
     WHERE t.app = s.app AND scope = 'final' AND verdict = 'false_pos') AS false_positives
  FROM cheating_signals s GROUP BY app
)
SELECT *, CASE WHEN false_positives > 0 OR recent >= 20 OR recent_rate >= 0.005 THEN 'alert'
  WHEN recent >= 5 OR recent_rate >= 0.001 THEN 'warn' ELSE 'ok' END AS alert_level
FROM apps
