-- Feedback documents per app and day.
WITH timed AS (
  SELECT app, coalesce(created_unix.integer_value,
    TRY_CAST(trunc(created_unix.double_value) AS BIGINT)) AS created
  FROM feedback_docs
)
SELECT app, (make_timestamp(created * 1000000) + INTERVAL 9 HOUR)::DATE AS day,
  count(*) AS docs, max(created) AS last_unix
FROM timed WHERE created > 0 GROUP BY ALL
