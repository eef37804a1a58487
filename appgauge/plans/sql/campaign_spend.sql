-- Cost per account, day and package, from each day's latest payload.
-- uses: spend_lines
WITH latest AS (
  SELECT * FROM spend_lines WHERE grain = 'campaign'
  QUALIFY payload_id = max(payload_id) OVER (PARTITION BY account_id, day)
)
SELECT account_id, day, coalesce(nullif(trim(l.package_id, ' '), ''),
  '(unspecified)') AS package_id,
  coalesce(sum(rounded), 0)::BIGINT AS cost,
  coalesce(sum(l.conversions) FILTER (isfinite(l.conversions)), 0) AS conversions,
  coalesce(list(DISTINCT campaign ORDER BY campaign) FILTER (campaign <> ''), []) AS campaigns
FROM latest l GROUP BY ALL
