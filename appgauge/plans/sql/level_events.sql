-- The level events of each game with their level, where it is in range.
-- uses: widget_events
SELECT app, user_pseudo_id, is_base, event_name = level_spec.start_event AS is_start,
  event_name = level_spec.clear_event AS is_clear, event_name = level_spec.fail_event AS is_fail,
  list_filter(params, lambda p: p.key = level_spec.param)[1].as_integer AS number
FROM widget_events JOIN app_registry USING (app)
WHERE (is_start OR is_clear OR is_fail) AND number BETWEEN 1 AND coalesce(level_spec.max_level, 100)
