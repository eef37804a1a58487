-- uses: daily_country_spend
SELECT iso_code, sum(s.cost)::BIGINT AS cost, sum(s.conversions) AS conversions,
  sum(s.click_count)::BIGINT AS click_count, min(day) AS first_day, max(day) AS last_day
FROM daily_country_spend s WHERE day >= '2025-01-19' GROUP BY iso_code
