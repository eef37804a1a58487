-- uses: listed_apps, revenue_reconciliation
WITH earned AS (
  SELECT app, strftime(day, '%Y%m') AS ym, ad_krw + purchase_krw AS krw FROM revenue_reconciliation
  WHERE day <= '2025-03-20'
), shown AS (
  SELECT app FROM listed_apps UNION SELECT app FROM earned WHERE app = '_other' AND krw > 0
)
SELECT coalesce(shown.app, '_total') AS app,
  coalesce(sum(krw) FILTER (ym = '202410'), 0) AS m_2024_10,
  coalesce(sum(krw) FILTER (ym = '202411'), 0) AS m_2024_11,
  coalesce(sum(krw) FILTER (ym = '202412'), 0) AS m_2024_12,
  coalesce(sum(krw) FILTER (ym = '202501'), 0) AS m_2025_01,
  coalesce(sum(krw) FILTER (ym = '202502'), 0) AS m_2025_02,
  coalesce(sum(krw) FILTER (ym = '202503'), 0) AS m_2025_03,
  m_2024_10 + m_2024_11 + m_2024_12 + m_2025_01 + m_2025_02 + m_2025_03 AS total_krw
FROM shown LEFT JOIN earned ON earned.app = shown.app GROUP BY ROLLUP (shown.app)
