WITH feeds AS (
  SELECT 'ad_revenue' AS source, max(pulled_at) AS loaded FROM ad_network_report GROUP BY account_id
  UNION ALL SELECT 'spend', max(received_at) FROM ad_spend GROUP BY account_id
), sources AS (
  SELECT source, max(loaded) AS last_loaded,
    coalesce(max(loaded) < TIMESTAMPTZ '2025-03-20 06:00:00+00', true) AS stale,
    count(loaded) AS accounts,
    count(*) FILTER (loaded < TIMESTAMPTZ '2025-03-20 06:00:00+00') AS stale_accounts
  FROM unnest(['ad_revenue', 'spend']) automatic(source) LEFT JOIN feeds USING (source)
  GROUP BY source
  UNION ALL BY NAME SELECT 'store_report' AS source, max(fetched_at) AS last_loaded
  FROM store_orders
  UNION ALL BY NAME SELECT 'voids' AS source, max(pulled_at) AS last_loaded FROM voided_orders
  UNION ALL BY NAME SELECT 'ledger' AS source, max(entered_at) AS last_loaded FROM ledger_entries
)
SELECT * REPLACE (make_timestamp(epoch_us(last_loaded)) AS last_loaded)
FROM (FROM sources UNION ALL BY NAME SELECT 'all' AS source, max(last_loaded) AS last_loaded
  FROM sources)
