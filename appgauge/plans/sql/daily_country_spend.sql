-- Cost per day and country, from each account's latest line with any cost or clicks.
-- uses: spend_lines
WITH winners AS (
  SELECT * FROM spend_lines JOIN countries USING (geo_id)
  WHERE grain = 'country' AND (rounded <> 0 OR click_count <> 0)
  QUALIFY row_number() OVER (PARTITION BY account_id, day, iso_code ORDER BY line_id DESC) = 1
)
SELECT day, iso_code, coalesce(sum(rounded), 0)::BIGINT AS cost,
  coalesce(sum(w.conversions) FILTER (isfinite(w.conversions)), 0) AS conversions,
  coalesce(sum(w.click_count), 0)::BIGINT AS click_count,
  coalesce(sum(w.impressions), 0)::BIGINT AS impressions
FROM winners w GROUP BY day, iso_code
