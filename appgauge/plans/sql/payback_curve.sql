-- uses: revenue_reconciliation, daily_account_spend, listed_activity
WITH days AS (
  SELECT day, coalesce((SELECT cost FROM daily_account_spend s WHERE s.day = c.day), 0) AS spend,
    coalesce((SELECT sum(ad_krw + purchase_krw) FROM revenue_reconciliation r WHERE r.day = c.day),
      0) AS revenue_krw,
    coalesce((SELECT sum(a.new_users) FROM listed_activity a WHERE a.day = c.day),
      0)::BIGINT AS new_users
  FROM (SELECT DATE '2025-02-20' + d::INT AS day FROM range(29) offsets(d)) c
)
SELECT *, (sum(spend) OVER (ORDER BY day))::BIGINT AS total_spend,
  sum(revenue_krw) OVER (ORDER BY day) AS total_revenue_krw,
  total_revenue_krw - total_spend AS total_profit_krw
FROM days
