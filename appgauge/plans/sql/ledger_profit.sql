-- uses: ad_revenue_by_name, daily_account_spend, hand_ledger, primary_purchases
WITH automatic AS (
  SELECT DISTINCT day, 'ad_revenue' AS series, 'USD' AS currency, day_usd::DOUBLE AS amount
  FROM ad_revenue_by_name
  UNION ALL SELECT day, 'spend', 'KRW', cost FROM daily_account_spend
), valued AS (
  SELECT day, series, amount * if(currency = 'KRW', 1,
    if(isfinite(fallback_rate), fallback_rate, 0)) AS krw FROM (
    FROM automatic
    UNION ALL SELECT day, series, currency, amount
    FROM hand_ledger ANTI JOIN automatic USING (day, series)
      WHERE series <> 'purchases'
    UNION ALL SELECT day, 'purchases', currency, amount FROM primary_purchases)
  LEFT JOIN currency_rules USING (currency)
)
SELECT day, coalesce(sum(krw) FILTER (series = 'ad_revenue'), 0) AS ad_krw,
  coalesce(sum(krw) FILTER (series = 'purchases'), 0) * 0.85 AS purchase_krw,
  coalesce(sum(krw) FILTER (series = 'spend'), 0) AS spend_krw,
  ad_krw + purchase_krw - spend_krw AS profit_krw
FROM valued GROUP BY day
