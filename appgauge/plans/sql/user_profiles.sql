-- Each user's lifetime profile.
-- uses: staged_events
SELECT app, user_pseudo_id, md5(user_pseudo_id)[:6] AS tag, min(event_day) AS joined_day,
  strftime(make_timestamp(min(event_timestamp)) + INTERVAL 9 HOUR, '%H:%M') AS joined_at,
  max(event_day) AS last_day, count(DISTINCT event_date) AS active_days,
  coalesce(sum(engagement_ms), 0) / 60000 AS minutes,
  greatest(0, max(pct) FILTER (event_name = 'progress_pct'),
    max(deci) FILTER (event_name = 'progress_deci') / 10) AS progress,
  greatest(0, max(rebirth) FILTER (event_name = 'prog_rebirth')) AS rebirths,
  count(*) FILTER (event_name = 'purchase') AS purchases,
  arg_min(e.country, (event_timestamp, e.country)) AS country,
  arg_max(e.version, (event_timestamp, e.version)) AS version,
  bit_or(stages) AS stage_mask, max(spine_stage) AS far
FROM staged_events e WHERE human AND NOT is_intraday AND user_pseudo_id IS NOT NULL
GROUP BY app, user_pseudo_id
