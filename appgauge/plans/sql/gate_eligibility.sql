-- uses: settled_events
WITH people AS (
  SELECT app, bool_or(event_name = 'codex_open' AND pct >= 100) AS collected,
    bool_or(event_name = 'progress_pct' AND pct >= 100) AS finished,
    max(event_date) >= '20250218' AS is_recent,
    arg_max(version, (event_timestamp, version)) = '1.0 (v121)' AS updated,
    bool_or(starts_with(event_name, 'city_')) AS inside
  FROM settled_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
)
SELECT app, count(*) AS all_users, count(*) FILTER (collected) AS codex_full,
  count(*) FILTER (finished) AS progress_full, count(*) FILTER (collected AND finished) AS eligible,
  count(*) FILTER (collected AND finished AND is_recent) AS eligible_recent,
  count(*) FILTER (updated) AS on_build, count(*) FILTER (inside) AS entered,
  count(*) FILTER (collected AND finished AND updated) AS eligible_on_build,
  count(*) FILTER (collected AND finished AND updated AND inside) AS eligible_entered,
  100 * eligible_entered / nullif(eligible_on_build, 0) AS conversion_pct,
  100 * on_build / all_users AS rollout_pct
FROM people GROUP BY app
