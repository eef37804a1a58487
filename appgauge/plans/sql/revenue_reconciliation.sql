-- uses: revenue_contributions
SELECT app, day, round(coalesce(sum(krw) FILTER (kind = 'ads'), 0), 4) AS ad_krw,
  round(coalesce(sum(krw) FILTER (kind <> 'ads'), 0), 4) AS purchase_krw,
  bool_or(from_events) AS provisional
FROM revenue_contributions GROUP BY app, day
