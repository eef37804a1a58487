-- One row per void of a listed app, from its earliest pull.
-- uses: package_owners
SELECT *, owner AS app, coalesce(nullif(order_id, ''), purchase_token[:24]) AS void_id
FROM voided_orders JOIN package_owners USING (package_id)
QUALIFY 1 = row_number() OVER (PARTITION BY void_id
  ORDER BY pulled_at, voided_time_millis, purchase_time_millis,
  owner, nullif(order_id, '') NULLS FIRST, voided_reason NULLS FIRST, voided_source NULLS FIRST)
