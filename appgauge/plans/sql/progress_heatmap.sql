-- uses: settled_events
WITH bests AS (
  SELECT app, table_date AS day, (max(pct) // 5 * 5)::INT AS bucket, user_pseudo_id
  FROM settled_events
  WHERE event_name = 'progress_pct' AND user_pseudo_id IS NOT NULL
    AND table_date BETWEEN '2025-02-02' AND '2025-03-19'
  GROUP BY app, table_date, user_pseudo_id HAVING max(pct) BETWEEN 1 AND 100
), grid AS (
  SELECT app, DATE '2025-02-02' + d::INT AS day, b::INT AS bucket
  FROM (SELECT DISTINCT app FROM bests), range(46) days(d), generate_series(0, 100, 5) buckets(b)
)
SELECT app, day, bucket, count(user_pseudo_id) AS users
FROM grid LEFT JOIN bests USING (app, day, bucket) GROUP BY ALL
