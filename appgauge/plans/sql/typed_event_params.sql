-- uses: flat_events
SELECT app, user_pseudo_id, event_timestamp, event_name, session_id,
  list_filter(params, lambda p: p.key = 'step')[1].as_text AS step,
  list_filter(params, lambda p: p.key = 'granted')[1].as_text AS granted,
  list_filter(params, lambda p: p.key = 'level')[1].as_integer AS level,
  list_filter(params, lambda p: p.key = 'stage')[1].as_integer AS stage,
  list_filter(params, lambda p: p.key = 'balance')[1].as_integer AS balance,
  amount,
  coalesce(list_filter(params, lambda p: p.key = 'sku')[1].string, product_id,
    list_filter(params, lambda p: p.key = 'id')[1].string) AS sku,
  apk_cert
FROM flat_events
