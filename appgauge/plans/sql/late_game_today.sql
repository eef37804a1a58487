-- uses: live_events, late_game_steps
SELECT app, number + 2 AS step_no, label AS step,
  count(DISTINCT user_pseudo_id) FILTER (event IS NULL OR event_name = event
    AND (event = label OR e.step = label)) AS users,
  100 * users / count(DISTINCT user_pseudo_id) AS pct
FROM live_events e, (FROM late_game_steps UNION ALL SELECT -1, 'active', NULL)
WHERE human AND user_pseudo_id IS NOT NULL AND starts_with(event_name, 'city_')
GROUP BY app, number, label
