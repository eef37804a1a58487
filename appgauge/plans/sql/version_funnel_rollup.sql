-- uses: staged_events, ladder_stages
WITH people AS (
  SELECT app, arg_min(version, (event_timestamp, version)) AS build, bit_or(stages) AS mask
  FROM staged_events WHERE human AND NOT is_intraday AND user_pseudo_id IS NOT NULL
  GROUP BY app, user_pseudo_id
), kept AS (
  SELECT * FROM people WHERE build IS NOT NULL QUALIFY count(*) OVER (PARTITION BY app, build) >= 30
)
SELECT app, version, stage_no, stage, count(*) AS users,
  sum((mask >> stage_no) & 1)::BIGINT AS reached,
  100 * reached / nullif(sum(mask & 1), 0) AS pct
FROM kept, unnest([build, '(all)']) labels(version), ladder_stages WHERE stage_no <= 24
GROUP BY app, version, stage_no, stage
