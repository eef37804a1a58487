-- Each game's declared funnel over its new users.
-- uses: widget_events
WITH steps AS (
  SELECT * FROM (SELECT app, generate_subscripts(funnel_steps, 1)::INT AS step_no,
    unnest(funnel_steps) AS spec
    FROM app_registry) WHERE spec IS NOT NULL
), counted AS (
  SELECT app, step_no, spec.label AS label, count(DISTINCT user_pseudo_id) FILTER (is_base) AS base,
    count(DISTINCT user_pseudo_id) FILTER (is_base AND event_name = spec.event AND 0 = coalesce(len(
      list_filter(spec.filters, lambda f: f IS NOT NULL AND NOT coalesce(
        list_contains(f.accept, list_filter(params, lambda p: p.key = f.param)[1].as_text),
        false))), 0)) AS users
  FROM steps LEFT JOIN widget_events USING (app) GROUP BY ALL
)
SELECT *, users / nullif(base, 0) AS share,
  (lag(users) OVER in_order - users) / nullif(lag(users) OVER in_order, 0) AS drop_rate,
  coalesce(drop_rate > 0.15, false) AS flagged
FROM counted WINDOW in_order AS (PARTITION BY app ORDER BY step_no)
