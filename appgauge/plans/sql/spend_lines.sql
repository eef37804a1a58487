-- The payload lines that have a real date, with their cost rounded.
SELECT *, TRY_CAST(regexp_extract(spend_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
  TRY_CAST(round_even(cost_krw, 0) AS BIGINT) AS rounded
FROM ad_spend WHERE day >= DATE '0001-01-01'
