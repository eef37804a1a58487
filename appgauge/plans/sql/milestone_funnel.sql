-- uses: settled_events
SELECT app, step_no, milestone AS step,
  count(DISTINCT user_pseudo_id) FILTER (e.step = milestone) AS users,
  100 * users / nullif(count(DISTINCT user_pseudo_id) FILTER (e.step = 'new_game'),
    0) AS pct_of_start
FROM settled_events e, (VALUES (1, 'new_game'), (2, 'game_sale'), (3, 'first_rebirth')) m(step_no,
  milestone)
WHERE event_name = 'onb_step' GROUP BY app, step_no, milestone
