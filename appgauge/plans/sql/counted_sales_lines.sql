-- The valid charges and refunds of each month's latest report, with prices in cents.
-- uses: report_lines
WITH latest AS (
  SELECT * FROM report_lines QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY report_month)
), typed AS (
  SELECT report_month, trim(order_number, ' ') AS number, trim(package_id, ' ') AS package,
    trim(currency_of_sale, ' ') AS currency,
    coalesce(trim(buyer_country, ' '), '') AS buyer_country,
    CASE WHEN regexp_matches(lower(financial_status), 'refund|chargeback') THEN -1
      WHEN lower(trim(financial_status, ' ')) = 'charged' THEN 1 END AS direction,
    TRY_CAST(regexp_extract(trim(order_charged_timestamp, ' '), '^[0-9]{1,10}$') AS BIGINT) AS unix,
    list_transform([item_price, charged_amount],
      lambda text: (1000000 * abs(TRY_CAST(regexp_extract(
      coalesce(nullif(replace(trim(text, ' '), ',', ''), ''), '0'),
      '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS DECIMAL(22, 6))))::HUGEINT) AS micros
  FROM latest
)
SELECT *, (make_timestamp(unix * 1000000) + INTERVAL 9 HOUR)::DATE AS day,
  list_transform(micros, lambda m: (m // 10000 + (m % 10000 > 5000
    OR m % 20000 = 15000)::INT)::BIGINT) AS cents
FROM typed
WHERE direction IS NOT NULL AND unix IS NOT NULL AND package <> '' AND currency <> ''
  AND list_count(micros) = 2
