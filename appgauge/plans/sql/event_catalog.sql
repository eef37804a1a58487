-- uses: flat_events
WITH kept AS (
  SELECT * FROM flat_events
  WHERE preferred AND human AND table_date BETWEEN '2025-03-06' AND '2025-03-20'
    AND event_day BETWEEN '2025-03-07' AND '2025-03-20'
), daily AS (
  SELECT app, event_name, event_day, count(event_timestamp) AS n,
    count(DISTINCT user_pseudo_id) AS users
  FROM (SELECT DISTINCT app, event_name FROM kept)
  JOIN (SELECT DISTINCT app, event_day FROM kept) USING (app)
  LEFT JOIN kept USING (app, event_name, event_day)
  GROUP BY ALL
)
SELECT app, event_name, row_number() OVER (PARTITION BY app
  ORDER BY sum(n) DESC, event_name)::INT AS place,
  sum(n)::BIGINT AS total, list(n ORDER BY event_day) AS by_day, sum(n) / count(*) AS daily_mean,
  max(users) AS peak_users
FROM daily GROUP BY app, event_name QUALIFY place <= 60
