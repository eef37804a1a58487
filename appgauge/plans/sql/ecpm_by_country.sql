WITH latest AS (
  SELECT report_row.dimension_values AS d, report_row.metric_values AS m FROM ad_network_report
  WHERE report_kind = 'country' QUALIFY pull_id = max(pull_id) OVER (PARTITION BY account_id)
), sums AS (
  SELECT coalesce(nullif(d.country.value, ''), '??') AS country,
    coalesce(sum(TRY_CAST(regexp_extract(m.estimated_earnings.micros_value,
      '^[+-]?[0-9]{1,18}$') AS BIGINT)), 0) / 1000000 AS usd,
    coalesce(sum(TRY_CAST(regexp_extract(m.impressions.integer_value,
      '^[+-]?[0-9]{1,18}$') AS BIGINT)), 0)::BIGINT AS impressions
  FROM latest WHERE contains(lower(d.app.display_label), 'harbor') GROUP BY ALL
)
SELECT *, usd / nullif(sum(usd) OVER (), 0) AS share,
  coalesce(1000 * usd / nullif(impressions, 0), 0) AS ecpm FROM sums
