-- Every user with their three cheating flags and the evidence.
-- uses: settled_events
WITH timed AS (
  SELECT *, if(secs_since_install IS NOT NULL, event_timestamp, NULL) AS clocked,
    count(*) FILTER (event_name = 'progress_pct')
      OVER (PARTITION BY app, user_pseudo_id, floor(event_timestamp / 1000000)) AS same_second
  FROM settled_events WHERE user_pseudo_id IS NOT NULL
)
SELECT app, user_pseudo_id, min(event_day) AS first_day,
  coalesce(max(secs_since_install) - min(secs_since_install)
    - round((max(clocked) - min(clocked)) / 1000000)::BIGINT, 0) AS drift_secs,
  max(same_second) AS burst, count(*) FILTER (event_name = 'purchase_anomaly') AS forged,
  count(*) FILTER (event_name = 'purchase_anomaly' AND timed.granted IN ('true', '1')) AS granted,
  greatest(0, max(pct) FILTER (event_name = 'progress_pct')) AS max_pct,
  count(clocked) >= 5 AND drift_secs > 3600 AS clock_drift, burst >= 10 AS pct_burst,
  forged >= 1 AS fake_purchase
FROM timed GROUP BY app, user_pseudo_id
