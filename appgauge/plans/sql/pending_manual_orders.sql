-- uses: report_reach, distinct_voids, package_owners, conversion_rates
WITH pending AS (
  SELECT order_id, coalesce(owner, '_other') AS app, order_date AS day,
    coalesce(nullif(m.currency, ''), 'KRW') AS currency, coalesce(m.earn, 0)::DECIMAL(18, 2) AS earn
  FROM manual_orders m LEFT JOIN package_owners USING (package_id), report_reach
  WHERE order_date IS NOT NULL
    AND (last_minute IS NULL OR epoch_us(ordered_at) > last_minute * 1000000)
    AND NOT EXISTS (FROM distinct_voids WHERE void_id = m.order_id)
)
SELECT pending.*, earn * coalesce(rate, 0) AS earn_krw FROM pending
LEFT JOIN conversion_rates r
  ON r.currency = pending.currency AND day >= valid_from AND day < valid_before
