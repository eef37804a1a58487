-- uses: daily_account_spend, campaign_spend, package_owners
WITH totals AS (
  SELECT day, cost AS day_total FROM daily_account_spend
  WHERE cost <> 0 AND day BETWEEN '2025-02-20' AND '2025-03-20'
), by_app AS (
  SELECT day, owner AS app, sum(c.cost)::BIGINT AS cost, day_total
  FROM totals JOIN campaign_spend c USING (day) JOIN package_owners USING (package_id) GROUP BY ALL
)
SELECT * FROM by_app
UNION ALL
SELECT day, '_unassigned', (totals.day_total - coalesce(sum(cost), 0))::BIGINT AS rest,
  totals.day_total
FROM totals LEFT JOIN by_app USING (day) GROUP BY day, totals.day_total HAVING rest > 0
