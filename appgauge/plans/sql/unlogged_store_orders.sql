-- uses: counted_sales_lines, package_owners, priced_purchases
WITH charges AS (
  SELECT DISTINCT coalesce(owner, '_other') AS app, day, number,
    EXISTS (FROM priced_purchases p
      WHERE p.app = owner AND coalesce(p.order_id, p.transaction_id) = number) AS found
  FROM counted_sales_lines LEFT JOIN package_owners ON package_id = package WHERE direction = 1
)
SELECT app, day, count(*) AS charged_orders, count(*) FILTER (found) AS logged,
  count(*) FILTER (NOT found) AS unlogged, count(*) FILTER (NOT found) / count(*) AS unlogged_share
FROM charges GROUP BY app, day
