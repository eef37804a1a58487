-- uses: settled_events
WITH people AS (
  SELECT app, bool_or(event_name = 'codex_open') AS opened,
    bool_or(event_name = 'codex_open' AND pct >= 100) AS collected,
    bool_or(event_name = 'progress_pct' AND pct >= 100) AS finished,
    max(list_filter(params, lambda p: p.key = 'world')[1].whole)
      FILTER (event_name = 'prog_rebirth') AS world
  FROM settled_events WHERE user_pseudo_id IS NOT NULL GROUP BY app, user_pseudo_id
)
SELECT app, count(*) AS all_users, count(*) FILTER (opened) AS opened_codex,
  count(*) FILTER (collected) AS codex_full,
  count(*) FILTER (finished AND NOT opened) AS finished_unseen, max(world) AS furthest_world
FROM people GROUP BY app
