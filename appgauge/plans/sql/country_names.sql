-- The country behind each spelling: an alias first, else an official name, then the smallest id.
SELECT country, iso_code, tier FROM (
  SELECT unnest(aliases) AS country, 0 AS choice, geo_id, iso_code, tier FROM countries
  UNION ALL SELECT country_name, 1, geo_id, iso_code, tier FROM countries)
QUALIFY row_number() OVER (PARTITION BY country ORDER BY choice, geo_id) = 1
