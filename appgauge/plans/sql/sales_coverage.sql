-- uses: report_lines, counted_sales_lines
SELECT report_month AS month, make_timestamp(epoch_us(fetched)) AS fetched_at,
  max(day) AS last_day, max(unix) // 60 * 60 AS last_minute
FROM (SELECT report_month, max(fetched_at) AS fetched FROM report_lines GROUP BY ALL)
LEFT JOIN counted_sales_lines USING (report_month) GROUP BY report_month, fetched
