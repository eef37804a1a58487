-- uses: settled_events, late_game_steps
WITH entrants AS (
  SELECT * FROM settled_events WHERE user_pseudo_id IS NOT NULL
  QUALIFY bool_or(event_name = 'city_enter') OVER (PARTITION BY app, user_pseudo_id)
)
SELECT app, number AS step_no, label AS step,
  count(DISTINCT user_pseudo_id) FILTER (event_name = event
    AND (event = label OR e.step = label)) AS users,
  100 * users / count(DISTINCT user_pseudo_id) AS pct
FROM entrants e, late_game_steps GROUP BY app, number, label
