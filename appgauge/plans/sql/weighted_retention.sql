-- uses: cohort_retention
SELECT app, day_n, count(*) AS cohorts, sum(c.base)::BIGINT AS base,
  sum(c.retained)::BIGINT AS retained,
  sum(c.rolling)::BIGINT AS rolling, sum(c.retained) / sum(c.base) AS classic_rate,
  sum(c.rolling) / sum(c.base) AS rolling_rate
FROM cohort_retention c
WHERE c.retained IS NOT NULL AND DATE '2025-03-20' - cohort_day BETWEEN day_n + 1 AND day_n + 29
GROUP BY app, day_n
