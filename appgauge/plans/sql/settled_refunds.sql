-- Every void, decoded, with its status and, where it corrects revenue, its price.
-- uses: distinct_voids, refund_matching, report_reach
SELECT void_id, v.app, (epoch_ms(purchase_time_millis) + INTERVAL 9 HOUR)::DATE AS purchased,
  (epoch_ms(voided_time_millis) + INTERVAL 9 HOUR)::DATE AS voided,
  CASE WHEN voided_reason BETWEEN 0 AND 8
    THEN ['other', 'remorse', 'not_received', 'defective', 'accidental_purchase',
    'fraud', 'friendly_fraud', 'chargeback', 'unacknowledged_purchase'][voided_reason + 1]
    ELSE voided_reason::VARCHAR END AS reason,
  CASE WHEN voided_source BETWEEN 0 AND 2 THEN ['user', 'developer', 'google'][voided_source + 1]
    ELSE voided_source::VARCHAR END AS source,
  if(contains(void_id, '..'), 'sub', 'iap') AS kind,
  CASE WHEN typed_in THEN 'manual' WHEN purchased <= reported_until THEN 'covered'
    WHEN m.amount IS NOT NULL THEN 'priced' ELSE 'unpriced' END AS status,
  if(status = 'priced', m.event_day, NULL) AS event_day,
  if(status = 'priced', m.currency, NULL) AS currency,
  if(status = 'priced', m.amount, NULL) AS amount, if(status = 'priced', m.is_test, NULL) AS is_test
FROM distinct_voids v JOIN refund_matching m USING (void_id)
LEFT JOIN (SELECT DISTINCT order_id AS void_id, true AS typed_in
  FROM manual_orders) USING (void_id), report_reach
