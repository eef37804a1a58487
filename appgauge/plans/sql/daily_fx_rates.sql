-- uses: conversion_rates
WITH grid AS (
  SELECT DATE '2024-12-21' + d::INT AS day, currency FROM range(90) days(d), (
    SELECT currency FROM conversion_rates
    UNION SELECT trim(currency_of_sale, ' ') FROM store_orders
    WHERE trim(currency_of_sale, ' ') <> '')
)
SELECT day, grid.currency, coalesce(r.rate, 0) AS rate,
  coalesce(r.rate_source, 'missing') AS rate_source,
  CASE WHEN r.rate_source = 'quote' THEN valid_from END AS quote_date
FROM grid LEFT JOIN conversion_rates r
  ON r.currency = grid.currency AND day >= valid_from AND day < valid_before
