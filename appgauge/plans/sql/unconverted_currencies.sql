-- uses: revenue_contributions
SELECT currency, sum(c.amount)::DOUBLE AS amount, min(day) AS first_day, max(day) AS last_day
FROM revenue_contributions c WHERE lacks_rate GROUP BY currency
