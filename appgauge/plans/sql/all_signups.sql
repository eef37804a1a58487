-- Everyone with a first_open in the last 24 hours, robots and test builds included.
-- uses: staged_events
SELECT app, user_pseudo_id, md5(user_pseudo_id)[:6] AS tag,
  arg_min(e.country, (event_timestamp, e.country)) AS country,
  coalesce(nullif(arg_min(e.version, (event_timestamp, e.version)), ''), '?') AS version,
  min(event_timestamp) AS joined_ts, max(event_timestamp) AS last_ts, count(*) AS events,
  count(DISTINCT session_id) AS sessions,
  count(*) FILTER (event_name = 'mon_offline_claim') AS claims,
  count(*) FILTER (event_name = 'mon_offline_claim' AND method IN ('ad', 'gem')) AS boosted,
  coalesce(sum(engagement_ms), 0) / 60000 AS minutes,
  greatest(0, max(pct) FILTER (event_name = 'progress_pct'),
    max(deci) FILTER (event_name = 'progress_deci') / 10) AS progress,
  bit_or(stages) AS stage_mask, max(spine_stage) AS far,
  bool_or(event_name = 'onb_step' AND step = 'first_settle') AS has_stayed
FROM staged_events e
WHERE user_pseudo_id IS NOT NULL AND event_timestamp >= epoch_us(TIMESTAMP '2025-03-19 09:00:00')
  AND (is_intraday AND table_date = live_date OR preferred AND table_date = live_date - 1)
GROUP BY app, user_pseudo_id HAVING bool_or(event_name = 'first_open')
