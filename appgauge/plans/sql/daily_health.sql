-- uses: daily_activity
SELECT app, day, dau, new_users, greatest(0, dau - new_users) AS returning_users,
  sessions_per_user, ads_per_user, exceptions, uninstalls
FROM daily_activity QUALIFY row_number() OVER (PARTITION BY app ORDER BY day DESC) <= 14
