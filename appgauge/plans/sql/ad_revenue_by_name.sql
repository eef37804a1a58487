-- Ad revenue per day and ad name.
-- uses: latest_ad_entries
SELECT day, ad_name, sum(earned)::DECIMAL(18, 2) AS usd,
  (sum(sum(earned)) OVER (PARTITION BY day))::DECIMAL(18, 2) AS day_usd
FROM latest_ad_entries GROUP BY day, ad_name
