-- The stored daily rows of the listed apps.
-- uses: daily_activity, listed_apps
SELECT * FROM daily_activity SEMI JOIN listed_apps USING (app)
