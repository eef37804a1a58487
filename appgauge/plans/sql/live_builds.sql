-- uses: all_signups
WITH builds AS (
  SELECT app, version, count(*) AS signups,
    greatest(2, sum(count(*)) OVER (PARTITION BY app) * 15 // 100)::BIGINT AS threshold,
    signups >= threshold OR signups = max(count(*)) OVER (PARTITION BY app) AS is_live
  FROM all_signups WHERE country <> '' GROUP BY app, version
)
SELECT *, 1 = row_number() OVER (PARTITION BY app ORDER BY is_live DESC,
    coalesce(TRY_CAST(regexp_extract(version, 'v([0-9]+)', 1) AS HUGEINT), -1) DESC,
    version DESC) AS is_newest,
  (SELECT count(*) FROM all_signups s
    WHERE s.app = builds.app AND coalesce(country, '') = '') AS robots
FROM builds
