-- uses: custom_purchases
SELECT * EXCLUDE (table_date, event_day) FROM custom_purchases
