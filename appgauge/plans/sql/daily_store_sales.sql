-- Reported sales per day, package and currency.
-- uses: counted_sales_lines
SELECT day, package AS package_id, currency,
  sum(direction * cents[1] * 0.01)::DECIMAL(18, 2) AS net,
  sum(direction * cents[2] * 0.01)::DECIMAL(18, 2) AS gross, sum(direction)::BIGINT AS net_orders,
  count(*) FILTER (direction < 0) AS refunds, max(unix) AS last_unix
FROM counted_sales_lines GROUP BY day, package, currency
