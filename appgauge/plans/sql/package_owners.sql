-- The listed app behind each package.
-- uses: listed_apps
SELECT package_id, min(app) AS owner FROM listed_apps GROUP BY package_id
