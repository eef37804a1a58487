-- uses: all_signups, live_builds, ladder_stages
SELECT app, stage_no, stage, count(*) AS cohort,
  count(*) FILTER ((stage_mask >> stage_no) & 1 = 1) AS recorded,
  CASE WHEN stage_no <= 22 THEN count(*) FILTER (far >= stage_no) ELSE recorded END AS reached,
  100 * reached / cohort AS pct, count(*) FILTER (has_stayed) AS stayed
FROM all_signups JOIN live_builds USING (app, version), ladder_stages
WHERE country <> '' AND is_live GROUP BY app, stage_no, stage
