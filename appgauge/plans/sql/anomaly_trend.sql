-- uses: cheating_signals
SELECT app, first_day, count(*) FILTER (clock_drift OR pct_burst OR fake_purchase) AS flagged,
  count(*) FILTER (clock_drift) AS drift_users, count(*) FILTER (pct_burst) AS burst_users,
  count(*) FILTER (fake_purchase) AS forging_users, sum(s.granted)::BIGINT AS granted,
  count(*) AS joined, flagged / joined AS rate
FROM cheating_signals s GROUP BY app, first_day HAVING flagged > 0
