-- uses: level_events
WITH stats AS (
  SELECT app, number AS level, count(DISTINCT user_pseudo_id) FILTER (is_start) AS starters,
    count(DISTINCT user_pseudo_id) FILTER (is_clear) AS clearers,
    count(*) FILTER (is_start) AS attempts,
    count(*) FILTER (is_fail) AS fails, clearers / nullif(starters, 0) AS clear_rate,
    attempts / nullif(starters, 0) AS attempts_per_starter,
    fails / nullif(starters, 0) AS fails_per_starter
  FROM level_events GROUP BY app, number
), walls AS (
  (SELECT app, level FROM stats WHERE level > 2 AND starters >= 5 AND clear_rate < 0.9
   QUALIFY row_number() OVER (PARTITION BY app ORDER BY clear_rate, level) <= 3)
  UNION
  (SELECT app, level FROM stats WHERE level > 2 AND starters >= 5 AND fails_per_starter > 0
   QUALIFY row_number() OVER (PARTITION BY app ORDER BY fails_per_starter DESC, level) <= 3)
)
SELECT *, EXISTS (FROM walls w WHERE w.app = stats.app AND w.level = stats.level) AS is_wall
FROM stats
