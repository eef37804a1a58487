-- uses: counted_sales_lines
WITH charged AS (
  SELECT * FROM counted_sales_lines WHERE direction = 1 AND cents[1] > 0 AND cents[2] > 0
), sums AS (
  SELECT currency, scope, country, count(*) AS charges,
    sum(cents[1] * 0.01)::DECIMAL(18, 2) AS net, sum(cents[2] * 0.01)::DECIMAL(18, 2) AS gross
  FROM (
    SELECT *, 'country' AS scope, coalesce(nullif(buyer_country, ''), '(unknown)') AS country
    FROM charged
    UNION ALL SELECT *, 'currency', 'all' FROM charged)
  GROUP BY ALL
)
SELECT sums.*, (gross - net) / net AS measured_rate, coalesce(rate, 0) AS tax_rate,
  rate IS NOT NULL AS configured, gross / nullif(1 + coalesce(rate, 0), 0) / net AS estimate_ratio
FROM sums LEFT JOIN (
  SELECT currency, tax_rate AS rate FROM currency_rules WHERE isfinite(tax_rate)) USING (currency)
