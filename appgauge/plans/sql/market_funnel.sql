-- uses: recent_signups, country_names
SELECT app, scope, market, count(*) AS users, count(*) FILTER (far >= 1) AS intro_done,
  count(*) FILTER (far >= 10) AS property_2, count(*) FILTER (far >= 14) AS game_sale,
  count(*) FILTER (far >= 22) AS first_rebirth,
  list(minutes ORDER BY minutes)[count(*) // 2 + 1] AS median_minutes
FROM recent_signups LEFT JOIN country_names USING (country),
  LATERAL (VALUES ('country', country), ('tier', coalesce(tier, 'T3'))) scopes(scope, market)
GROUP BY app, scope, market
