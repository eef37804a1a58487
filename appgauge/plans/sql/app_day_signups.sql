-- uses: listed_apps, listed_activity
SELECT coalesce(shown.app, '_total') AS app,
  coalesce(sum(new_users) FILTER (day = '2025-03-14'), 0)::BIGINT AS d_2025_03_14,
  coalesce(sum(new_users) FILTER (day = '2025-03-15'), 0)::BIGINT AS d_2025_03_15,
  coalesce(sum(new_users) FILTER (day = '2025-03-16'), 0)::BIGINT AS d_2025_03_16,
  coalesce(sum(new_users) FILTER (day = '2025-03-17'), 0)::BIGINT AS d_2025_03_17,
  coalesce(sum(new_users) FILTER (day = '2025-03-18'), 0)::BIGINT AS d_2025_03_18,
  coalesce(sum(new_users) FILTER (day = '2025-03-19'), 0)::BIGINT AS d_2025_03_19,
  coalesce(sum(new_users) FILTER (day = '2025-03-20'), 0)::BIGINT AS d_2025_03_20,
  coalesce(sum(new_users) FILTER (day BETWEEN '2025-03-14' AND '2025-03-20'), 0)::BIGINT AS total
FROM listed_apps shown LEFT JOIN listed_activity a ON a.app = shown.app GROUP BY ROLLUP (shown.app)
