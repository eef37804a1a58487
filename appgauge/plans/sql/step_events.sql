-- Every event with each funnel step that names it, and whether the step's filters accept it.
-- uses: flat_events, declared_steps
SELECT e.*, step_no, 0 = coalesce(len(list_filter(spec.filters, lambda f: f IS NOT NULL
  AND NOT coalesce(list_contains(f.accept,
    list_filter(params, lambda p: p.key = f.param)[1].as_text), false))), 0) AS accepted
FROM flat_events e JOIN declared_steps s ON s.app = e.app AND spec.event = event_name
