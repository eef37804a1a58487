-- One row per user and date of a preferred shard.
-- uses: staged_events
SELECT app, table_date, user_pseudo_id, is_intraday AS provisional, count(*) AS events,
  count(*) FILTER (event_name = 'first_open') AS first_opens,
  count(*) FILTER (event_name = 'session_start') AS sessions,
  count(*) FILTER (event_name = 'ad_impression') AS ad_impressions,
  count(*) FILTER (event_name = 'purchase') AS purchases,
  min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts,
  coalesce(sum(engagement_ms), 0) / 60000 AS minutes,
  greatest(0, max(pct) FILTER (event_name = 'progress_pct'),
    max(deci) FILTER (event_name = 'progress_deci') / 10) AS progress,
  arg_min(e.country, (event_timestamp, e.country)) AS country,
  arg_max(e.version, (event_timestamp, e.version)) AS version, bit_or(stages) AS stage_mask
FROM staged_events e WHERE preferred AND human AND user_pseudo_id IS NOT NULL
GROUP BY app, table_date, user_pseudo_id, is_intraday
