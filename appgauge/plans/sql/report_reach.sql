-- The reported months, and the day and minute of their last order (the distant past if none).
-- uses: report_lines, daily_store_sales
SELECT (SELECT coalesce(list(DISTINCT report_month), []) FROM report_lines) AS report_months,
  coalesce(max(day), DATE '0001-01-01') AS reported_until, max(last_unix) // 60 * 60 AS last_minute
FROM daily_store_sales
