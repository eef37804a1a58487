-- Per app, day and buyer's country with unlogged orders: purchase attempts and richest spenders.
-- uses: counted_sales_lines, package_owners, priced_purchases, country_names
WITH cases AS (
  SELECT owner AS app, day, buyer_country, count(DISTINCT number) AS unlogged
  FROM counted_sales_lines JOIN package_owners ON package_id = package
  WHERE direction = 1 AND NOT EXISTS (FROM priced_purchases p
    WHERE p.app = owner AND coalesce(p.order_id, p.transaction_id) = number)
  GROUP BY ALL
), seen AS (
  SELECT c.app, day, buyer_country, user_pseudo_id, event_name, event_timestamp, balance
  FROM flat_events e LEFT JOIN country_names USING (country)
  JOIN cases c ON c.app = e.app AND day = event_day
  WHERE abs(table_date - day) <= 1 AND (buyer_country = '' OR buyer_country = iso_code)
), attempts AS (
  SELECT app, day, buyer_country, unlogged, count(*) FILTER (event_name = 'purchase') AS purchases,
    count(*) FILTER (event_name = 'purchase_failed') AS failures,
    count(*) FILTER (event_name = 'purchase_anomaly') AS anomalies
  FROM cases LEFT JOIN seen USING (app, day, buyer_country) GROUP BY ALL
), spenders AS (
  SELECT app, day, buyer_country, row_number() OVER (PARTITION BY app, day, buyer_country
      ORDER BY max(balance) DESC, user_pseudo_id)::INT AS position,
    md5(user_pseudo_id)[:6] AS tag, count(*) AS spends, min(balance) AS low, max(balance) AS high,
    min(event_timestamp) AS first_ts, max(event_timestamp) AS last_ts
  FROM seen
  WHERE event_name = 'spend_virtual_currency' AND user_pseudo_id IS NOT NULL AND balance IS NOT NULL
  GROUP BY app, day, buyer_country, user_pseudo_id QUALIFY position <= 15
)
SELECT app, day, buyer_country, coalesce(position, 0) AS place, unlogged, purchases, failures,
  anomalies, tag, spends, low, high, first_ts, last_ts
FROM attempts LEFT JOIN spenders USING (app, day, buyer_country)
