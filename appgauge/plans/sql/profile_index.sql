-- uses: user_profiles
SELECT app, 'total' AS scope, 'all' AS label, count(*) AS users, false AS is_newest
FROM user_profiles GROUP BY app
UNION ALL
SELECT app, 'day', joined_day::VARCHAR, count(*), false FROM user_profiles GROUP BY app, joined_day
UNION ALL
SELECT app, 'version', version, count(*), 1 = row_number() OVER (PARTITION BY app
  ORDER BY coalesce(TRY_CAST(regexp_extract(version, 'v([0-9]+)', 1) AS HUGEINT), -1) DESC,
  version DESC)
FROM user_profiles WHERE version <> '' GROUP BY app, version HAVING count(*) >= 30
UNION ALL
SELECT app, 'progress', mark::VARCHAR, count(*) FILTER (progress >= mark), false
FROM user_profiles, unnest([1, 10, 50, 90, 100]) marks(mark) GROUP BY app, mark
