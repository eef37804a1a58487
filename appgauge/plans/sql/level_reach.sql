-- uses: widget_events, level_events
WITH tops AS (
  SELECT app, max(number) AS top FROM level_events
  WHERE is_start AND is_base AND user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
), levels AS (
  SELECT app, unnest(generate_series(1, max(top))) AS level FROM tops GROUP BY app
), bases AS (
  SELECT app, count(DISTINCT user_pseudo_id) AS base FROM widget_events WHERE is_base GROUP BY app
)
SELECT app, level, base, count(*) FILTER (top = level) AS stopped,
  count(*) FILTER (top >= level) AS reached,
  reached / base AS share
FROM levels JOIN tops USING (app) JOIN bases USING (app) GROUP BY app, level, base
