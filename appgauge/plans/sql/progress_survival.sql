-- uses: flat_events
WITH thresholds AS (
  SELECT *, lead(threshold) OVER (PARTITION BY track ORDER BY threshold) AS beyond FROM (
    SELECT 'progress_pct' AS track, unnest([50, 80, 90, 95, 100]) AS threshold
    UNION ALL SELECT 'codex_open', unnest([0, 25, 50, 70, 90, 100]))
), bests AS (
  SELECT app, event_name AS track, max(pct) AS best FROM flat_events
  WHERE NOT is_intraday AND user_pseudo_id IS NOT NULL GROUP BY app, event_name, user_pseudo_id
)
SELECT app, track, threshold, count(*) FILTER (best >= threshold) AS users,
  count(*) FILTER (best >= threshold AND (beyond IS NULL OR best < beyond)) AS in_band,
  users / nullif(lag(users) OVER (PARTITION BY app, track ORDER BY threshold), 0) AS pass_rate
FROM bests JOIN thresholds USING (track) GROUP BY app, track, threshold
