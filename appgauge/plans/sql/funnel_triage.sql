-- uses: listed_apps, declared_funnels, listed_activity
WITH early AS (
  SELECT *, lag(users, 1, base) OVER in_order AS before,
    CASE WHEN before > 0 THEN least(1, users / before) END AS conversion
  FROM declared_funnels WINDOW in_order AS (PARTITION BY app ORDER BY step_no)
  QUALIFY row_number() OVER in_order <= 6
), health AS (
  SELECT app, base, arg_min(step_no,
    (conversion, step_no)) FILTER (conversion IS NOT NULL) AS worst_step,
    min(conversion) AS worst_conversion,
    CASE WHEN base > 0 THEN least(1, arg_max(users, step_no) / base) END AS overall
  FROM early GROUP BY app, base
), judged AS (
  SELECT *, CASE WHEN base IS NULL THEN 'none' WHEN base < 30 THEN 'hold'
    WHEN worst_conversion < 0.6 THEN 'bad'
    WHEN worst_conversion < 0.85 OR overall < 0.6 THEN 'ok' ELSE 'good' END AS verdict
  FROM listed_apps LEFT JOIN health USING (app)
  LEFT JOIN (SELECT app, dau FROM listed_activity WHERE day = '2025-03-19') USING (app)
)
SELECT app, row_number() OVER (ORDER BY list_position(['bad', 'ok', 'good', 'hold', 'none'],
  verdict),
    coalesce(dau, 0) DESC, app)::INT AS place,
  verdict, base, worst_step, worst_conversion, overall, dau,
  count(*) OVER (PARTITION BY verdict) AS verdict_apps
FROM judged
