-- uses: step_events
WITH by_parameter AS (
  SELECT app, 'widget' AS section, generate_subscripts(widgets, 1)::INT AS item_no,
    unnest(widgets).event AS event_name, unnest(widgets).param AS param FROM app_registry
  UNION ALL SELECT app, 'level', unnest([1, 2, 3]),
    unnest([level_spec.start_event, level_spec.clear_event, level_spec.fail_event]),
    level_spec.param FROM app_registry
  UNION ALL SELECT app, 'subs', 1, subs.event, subs.param FROM app_registry
), items AS (
  SELECT * EXCLUDE (param) FROM by_parameter
  UNION ALL SELECT app, 'funnel', step_no, spec.event FROM declared_steps
), sent AS (
  SELECT app, section, item_no, table_date,
    param IS NULL OR list_filter(params, lambda p: p.key = param)[1].as_text IS NOT NULL AS usable
  FROM flat_events JOIN by_parameter USING (app, event_name) WHERE preferred AND human
  UNION ALL SELECT app, 'funnel', step_no, table_date, accepted
  FROM step_events WHERE preferred AND human
), counted AS (
  SELECT app, section, item_no, event_name, count(table_date) AS events,
    count(*) FILTER (table_date BETWEEN '2025-03-14' AND '2025-03-20') AS recent_events,
    count(*) FILTER (usable AND table_date BETWEEN '2025-03-14' AND '2025-03-20') AS recent_usable,
    max(table_date) FILTER (usable) AS last_usable
  FROM items LEFT JOIN sent USING (app, section, item_no) WHERE event_name IS NOT NULL GROUP BY ALL
)
SELECT *, CASE WHEN app NOT IN (SELECT app FROM flat_events
    WHERE preferred AND human AND table_date BETWEEN '2025-03-14' AND '2025-03-20') THEN 'no_data'
  WHEN recent_usable > 0 THEN 'ok' WHEN recent_events > 0 THEN 'param_mismatch'
  WHEN events > 0 THEN 'gone_silent' ELSE 'never_seen' END AS status
FROM counted
