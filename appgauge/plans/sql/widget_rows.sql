-- Each declared widget's events, with the widget's own parameter as read.
-- uses: widget_events
SELECT e.*, widget_no, spec, list_filter(params, lambda p: p.key = spec.param)[1] AS own
FROM (SELECT app, generate_subscripts(widgets, 1)::INT AS widget_no, unnest(widgets) AS spec
  FROM app_registry) w
JOIN widget_events e ON e.app = w.app AND event_name = spec.event
