-- Each game's users along its own steps: the last day's sign-ups, and everyone of all time.
-- uses: step_events, recent_signups
WITH members AS (
  SELECT 'live' AS scope, app, user_pseudo_id FROM recent_signups
  UNION SELECT 'final', app, user_pseudo_id FROM flat_events
  WHERE human AND NOT is_intraday AND user_pseudo_id IS NOT NULL
), done AS (
  SELECT scope, app, user_pseudo_id, list(DISTINCT step_no) AS steps,
    max(step_no) FILTER (event_name <> 'ad_impression') AS far
  FROM members JOIN step_events USING (app, user_pseudo_id)
  WHERE accepted AND if(scope = 'final', human AND NOT is_intraday,
    event_timestamp >= epoch_us(TIMESTAMP '2025-03-19 09:00:00')
    AND (is_intraday AND table_date = live_date OR preferred AND table_date = live_date - 1))
  GROUP BY ALL
), counted AS (
  SELECT app, scope, step_no, label, side, count(user_pseudo_id) AS cohort,
    count(*) FILTER (list_contains(steps, step_no)) AS recorded,
    count(*) FILTER (far >= step_no) AS passed, count(*) FILTER (far = step_no) AS ended
  FROM (SELECT app, unnest(['live', 'final']) AS scope, step_no, spec.label AS label,
    coalesce(spec.event = 'ad_impression', false) AS side FROM declared_steps)
  LEFT JOIN (FROM members LEFT JOIN done USING (scope, app, user_pseudo_id)) USING (scope, app)
  GROUP BY ALL
)
SELECT * EXCLUDE (passed, ended), if(side, recorded, passed) AS reached,
  if(side, NULL, ended) AS stopped, 100 * reached / nullif(cohort, 0) AS pct
FROM counted
