-- uses: listed_activity
WITH members AS (
  SELECT app, if(sum(dau) FILTER (day BETWEEN '2025-03-13' AND '2025-03-19') / 7 >= 10, app,
    '_minor') AS series
  FROM listed_activity GROUP BY app
  HAVING bool_or(dau > 0 AND day BETWEEN '2025-02-19' AND '2025-03-20')
), cells AS (
  SELECT series, day, count(*) AS apps, coalesce(sum(a.dau), 0)::BIGINT AS dau,
    coalesce(sum(a.new_users), 0)::BIGINT AS new_users
  FROM (SELECT members.*, DATE '2025-02-19' + d::INT AS day FROM members, range(30) offsets(d))
  LEFT JOIN listed_activity a USING (app, day) GROUP BY series, day
), totals AS (
  SELECT day, sum(dau)::BIGINT AS total_dau FROM cells GROUP BY day
)
SELECT cells.*, total_dau,
  (SELECT avg(total_dau) FROM totals WHERE total_dau > 0 AND day <= '2025-03-19') AS mean_total_dau
FROM cells JOIN totals USING (day)
