-- uses: daily_feedback, listed_apps
SELECT app, coalesce(sum(docs) FILTER (day = '2025-03-20'), 0)::BIGINT AS docs_today,
  coalesce(sum(docs) FILTER (day BETWEEN '2025-03-14' AND '2025-03-20'), 0)::BIGINT AS docs_7d,
  coalesce(sum(docs) FILTER (day BETWEEN '2025-02-19' AND '2025-03-20'), 0)::BIGINT AS docs_30d,
  max(last_unix) AS last_unix
FROM listed_apps LEFT JOIN daily_feedback USING (app) GROUP BY app
