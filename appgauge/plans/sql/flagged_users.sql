-- uses: cheating_signals
SELECT app, user_pseudo_id, first_day, clock_drift, pct_burst, fake_purchase, drift_secs, burst,
  forged,
  granted, max_pct
FROM cheating_signals WHERE clock_drift OR pct_burst OR fake_purchase
