-- Every event with flat dimensions, its shard's standing and its parameters read in every way.
WITH typed AS (
  SELECT *, list_transform(event_params, lambda p: {
    'key': p.key,
    'string': p.value.string_value,
    'whole': p.value.int_value,
    'flag': coalesce(p.value.string_value, p.value.int_value::VARCHAR),
    'as_text': coalesce(p.value.string_value, p.value.int_value::VARCHAR,
      regexp_replace(TRY_CAST(p.value.double_value::VARCHAR AS DECIMAL(38, 18))::VARCHAR, '\.?0*$',
        '')),
    'as_count': coalesce(p.value.int_value, TRY_CAST(round(p.value.double_value) AS BIGINT)),
    'as_integer': coalesce(p.value.int_value, TRY_CAST(round(p.value.double_value) AS BIGINT),
      TRY_CAST(regexp_extract(p.value.string_value, '^[+-]?[0-9]+$') AS BIGINT)),
    'as_amount': coalesce(
      CASE WHEN isfinite(p.value.double_value) THEN p.value.double_value END,
      CASE WHEN isfinite(p.value.float_value) THEN p.value.float_value END,
      p.value.int_value::DOUBLE)}) AS params
  FROM app_events
)
SELECT app, user_pseudo_id, table_date, is_intraday, event_name, event_timestamp, event_date,
  params,
  (make_timestamp(event_timestamp) + INTERVAL 9 HOUR)::DATE AS event_day,
  (make_timestamp(user_first_touch_timestamp) + INTERVAL 9 HOUR)::DATE AS first_touch_day,
  geo.country AS country, coalesce(geo.country, '') <> '' AS human,
  app_info.version AS version, app_info.install_source AS install_source,
  device.mobile_model_name AS device_model, device.operating_system_version AS os_version,
  NOT is_intraday OR bool_and(is_intraday) OVER (PARTITION BY app, table_date) AS preferred,
  max(table_date) FILTER (is_intraday) OVER (PARTITION BY app) AS live_date,
  list_filter(user_properties, lambda p: p.key = 'apk_cert')[1].value.string_value AS apk_cert,
  list_filter(params, lambda p: p.key = 'ga_session_id')[1].whole AS session_id,
  list_filter(params, lambda p: p.key = 'engagement_time_msec')[1].whole AS engagement_ms,
  list_filter(params, lambda p: p.key = 'secs_since_install')[1].whole AS secs_since_install,
  list_filter(params, lambda p: p.key = 'step')[1].string AS step,
  list_filter(params, lambda p: p.key = 'level')[1].whole AS level,
  list_filter(params, lambda p: p.key = 'rebirth')[1].whole AS rebirth,
  list_filter(params, lambda p: p.key = 'pct')[1].whole AS pct,
  list_filter(params, lambda p: p.key = 'deci')[1].whole AS deci,
  list_filter(params, lambda p: p.key = 'days_since_enter')[1].whole AS days_since_enter,
  list_filter(params, lambda p: p.key = 'method')[1].string AS method,
  list_filter(params, lambda p: p.key = 'placement')[1].string AS placement,
  list_filter(params, lambda p: p.key = 'result')[1].string AS result,
  list_filter(params, lambda p: p.key = 'reason')[1].string AS reason,
  list_filter(params, lambda p: p.key = 'product_id')[1].string AS product_id,
  list_filter(params, lambda p: p.key = 'currency')[1].string AS currency,
  list_filter(params, lambda p: p.key = 'granted')[1].flag AS granted,
  list_filter(params, lambda p: p.key = 'balance')[1].as_count AS balance,
  list_filter(params, lambda p: p.key = 'value')[1].as_amount AS amount
FROM typed
