-- The events that widgets count; is_base marks a new user's install or declared events.
-- uses: flat_events
SELECT e.*, first_touch_day >= '2025-02-18' AND (event_name = 'first_open'
  OR event_name IN (level_spec.start_event, level_spec.clear_event, level_spec.fail_event)
  OR list_contains(list_transform(funnel_steps, lambda s: s.event), event_name)
  OR list_contains(list_transform(widgets, lambda w: w.event), event_name)) AS is_base
FROM flat_events e JOIN app_registry USING (app)
WHERE preferred AND human AND table_date BETWEEN '2025-02-18' AND '2025-03-20'
