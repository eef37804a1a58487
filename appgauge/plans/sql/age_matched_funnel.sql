-- uses: flat_events
WITH steps AS (
  SELECT * FROM flat_events WHERE event_name = 'onb_step' AND user_pseudo_id IS NOT NULL
), begun AS (
  SELECT app, user_pseudo_id, h.hours, arg_min(version, (event_timestamp, version)) AS build
  FROM steps, unnest([6, 24]) h(hours) GROUP BY app, user_pseudo_id, h.hours
  HAVING bool_or(step = 'new_game') AND build IS NOT NULL
    AND min(event_timestamp) <= epoch_us(TIMESTAMP '2025-03-20 09:00:00') - h.hours * 3600000000
), kept AS (
  SELECT app, hours, build FROM begun GROUP BY app, hours, build HAVING count(*) >= 30
  QUALIFY 6 >= row_number() OVER (PARTITION BY app, hours
    ORDER BY coalesce(TRY_CAST(regexp_extract(build, 'v([0-9]+)', 1) AS HUGEINT), -1) DESC,
    build DESC)
)
SELECT app, hours, build AS version, stage, count(DISTINCT user_pseudo_id) AS starters,
  count(DISTINCT user_pseudo_id) FILTER (step = stage
    AND secs_since_install <= hours * 3600) AS reached,
  100 * reached / starters AS pct
FROM kept JOIN begun USING (app, hours, build) JOIN steps USING (app, user_pseudo_id),
  unnest(['intro_done', 'dev_launch', 'property_1', 'property_2', 'game_sale', 'first_donate',
    'first_rebirth']) s(stage)
GROUP BY app, hours, build, stage
