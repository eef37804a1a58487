-- Feedback per app and day with the totals of the 7 and 30 days ending there.
-- uses: daily_feedback
SELECT *,
  (SELECT sum(docs) FROM daily_feedback o
    WHERE o.app = d.app AND o.day BETWEEN d.day - 6 AND d.day)::BIGINT AS docs_7d,
  (SELECT sum(docs) FROM daily_feedback o
    WHERE o.app = d.app AND o.day BETWEEN d.day - 29 AND d.day)::BIGINT AS docs_30d
FROM daily_feedback d
