-- The earning entries of each account's and day's latest pull, rounded half-even to cents.
WITH entries AS (
  SELECT account_id, pull_id,
    try_strptime(regexp_extract(report_row.dimension_values.report_date.value, '^[0-9]{8}$'),
      '%Y%m%d')::DATE AS day,
    coalesce(nullif(report_row.dimension_values.app.display_label, ''),
      nullif(report_row.dimension_values.app.value, ''), '(unknown)') AS ad_name,
    TRY_CAST(regexp_extract(report_row.metric_values.estimated_earnings.micros_value,
      '^[+-]?[0-9]{1,18}$') AS BIGINT) AS micros,
    micros // 10000 + (micros % 10000 > 5000 OR micros % 20000 = 15000)::INT AS cents
  FROM ad_network_report WHERE report_kind = 'daily'
)
SELECT account_id, pull_id, day, ad_name, (cents * 0.01)::DECIMAL(18, 2) AS earned
FROM entries WHERE day >= DATE '0001-01-01' AND cents > 0
QUALIFY pull_id = max(pull_id) OVER (PARTITION BY account_id, day)
