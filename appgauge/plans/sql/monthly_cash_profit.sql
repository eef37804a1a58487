-- uses: revenue_reconciliation, daily_account_spend, hand_ledger, conversion_rates
WITH flows AS (
  SELECT *, day BETWEEN '2025-03-01' AND '2025-03-12' AS is_credit FROM (
    SELECT day, ad_krw + purchase_krw AS earned, 0::DOUBLE AS spent FROM revenue_reconciliation
    UNION ALL SELECT day, 0, cost FROM daily_account_spend
    UNION ALL SELECT day, 0, amount * coalesce(rate, 0)
    FROM (FROM hand_ledger ANTI JOIN daily_account_spend USING (day) WHERE series = 'spend') h
    LEFT JOIN conversion_rates r
      ON r.currency = h.currency AND day >= valid_from AND day < valid_before)
  WHERE day <= '2025-03-20'
), months AS (
  SELECT month, coalesce(sum(earned), 0) AS revenue_krw,
    coalesce(sum(spent) FILTER (is_credit), 0) AS credit_krw,
    coalesce(sum(spent) FILTER (NOT is_credit), 0) AS cash_krw
  FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2025-03-01',
    INTERVAL 1 MONTH))::DATE AS month FROM flows)
  LEFT JOIN flows ON month = date_trunc('month', day) GROUP BY month
)
SELECT *, revenue_krw - cash_krw - credit_krw AS profit_krw,
  revenue_krw - cash_krw AS cash_profit_krw,
  sum(revenue_krw - cash_krw) OVER (ORDER BY month) AS total_cash_profit_krw,
  month = '2025-03-01' AS on_credit
FROM months
