-- uses: campaign_spend, package_owners, listed_activity
WITH claimed AS (
  SELECT app, day, sum(cost)::BIGINT AS cost, round(sum(conversions), 4) AS conversions FROM (
    SELECT owner AS app, day, cost, conversions
    FROM campaign_spend JOIN package_owners USING (package_id)
    UNION ALL SELECT '_total', day, cost, conversions FROM campaign_spend) GROUP BY ALL
), measured AS (
  SELECT app, day, new_users AS installs FROM listed_activity
  UNION ALL SELECT '_total', day, sum(new_users)::BIGINT FROM listed_activity GROUP BY day
)
SELECT *, conversions > installs AS overclaimed,
  if(cost > 0 AND conversions > 0, cost / conversions, NULL) AS claimed_cpi,
  if(cost > 0 AND installs > 0, cost / installs, NULL) AS measured_cpi
FROM claimed LEFT JOIN measured USING (app, day)
