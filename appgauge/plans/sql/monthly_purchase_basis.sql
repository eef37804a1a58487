-- uses: revenue_reconciliation, report_reach
WITH earned AS (
  SELECT date_trunc('month', day)::DATE AS month, sum(purchase_krw) AS purchase_krw
  FROM revenue_reconciliation WHERE day <= '2025-03-20' GROUP BY ALL
), earning_months AS (
  SELECT month, coalesce(purchase_krw, 0) AS purchase_krw FROM (
    SELECT unnest(generate_series(min(month), DATE '2025-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM earned) LEFT JOIN earned USING (month)
)
SELECT month, purchase_krw,
  CASE WHEN month > reported_until THEN 'events'
    WHEN NOT list_contains(report_months, strftime(month, '%Y%m')) THEN 'unknown'
    WHEN last_day(month) > reported_until THEN 'partial' ELSE 'reported' END AS basis
FROM earning_months, report_reach
