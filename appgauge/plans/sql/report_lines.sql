-- The sales report lines with the month of their file.
SELECT *, right(regexp_replace(report_file, '[^0-9]', '', 'g'), 6) AS report_month FROM store_orders
