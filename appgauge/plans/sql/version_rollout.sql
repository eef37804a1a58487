-- uses: flat_events
WITH people AS (
  SELECT app, coalesce(arg_max(version, (event_timestamp, version)), '(none)') AS version
  FROM flat_events WHERE is_intraday AND user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
), shown AS (
  SELECT app, version, count(*) AS users FROM people GROUP BY app, version
  QUALIFY row_number() OVER (PARTITION BY app ORDER BY users DESC, version) <= 6
)
SELECT *, users / sum(users) OVER (PARTITION BY app) AS share_of_shown FROM shown
