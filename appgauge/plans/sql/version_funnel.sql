-- uses: staged_events, ladder_stages
WITH people AS (
  SELECT app, arg_min(e.version, (event_timestamp, e.version)) AS version, bit_or(stages) AS mask,
    (epoch_us(TIMESTAMP '2025-03-20 09:00:00') - min(event_timestamp)) // 3600000000 AS age_hours
  FROM staged_events e
  WHERE human AND NOT is_intraday AND user_pseudo_id IS NOT NULL
    AND table_date BETWEEN '2025-02-02' AND '2025-03-19'
  GROUP BY app, user_pseudo_id
), kept AS (
  SELECT app, version FROM people WHERE version IS NOT NULL GROUP BY app, version
  HAVING count(*) >= 50
  QUALIFY 12 >= row_number() OVER (PARTITION BY app
    ORDER BY coalesce(TRY_CAST(regexp_extract(version, 'v([0-9]+)', 1) AS HUGEINT), -1) DESC,
    version DESC)
)
SELECT app, version, stage_no, count(*) AS users, avg(age_hours) / 24 AS age_days,
  sum((mask >> stage_no) & 1)::BIGINT AS reached, 100 * reached / nullif(sum(mask & 1), 0) AS pct,
  100 * sum((mask >> 22) & 1) / nullif(sum((mask >> 14) & 1), 0) AS rebirth_pct
FROM people JOIN kept USING (app, version), ladder_stages WHERE stage_no <= 24
GROUP BY app, version, stage_no
