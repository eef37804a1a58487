-- Each known currency's rate from one quote day until the next. Other currencies are worth 0.
WITH quotes AS (
  SELECT DISTINCT * FROM fx_quotes WHERE per_eur > 0 AND isfinite(per_eur)
), periods AS (
  SELECT *, lead(valid_from, 1, DATE '9999-12-31') OVER (ORDER BY valid_from) AS valid_before
  FROM (SELECT rate_date AS valid_from, per_eur AS won FROM quotes WHERE currency = 'KRW'
    UNION ALL SELECT DATE '0001-01-01', NULL)
), codes AS (
  SELECT currency FROM fx_quotes UNION SELECT currency
  FROM currency_rules UNION SELECT unnest(['KRW', 'EUR'])
), offers AS (
  SELECT codes.currency, valid_from, valid_before,
    CASE WHEN codes.currency = 'EUR' THEN won WHEN codes.currency <> 'KRW'
      THEN won / per_eur END AS quoted,
    if(isfinite(fallback_rate), fallback_rate, NULL) AS fixed,
    if(isfinite(tax_rate), tax_rate, 0) AS tax
  FROM (FROM periods, codes) codes
  LEFT JOIN quotes ON quotes.currency = codes.currency AND rate_date = valid_from
  LEFT JOIN currency_rules ON currency_rules.currency = codes.currency
)
SELECT currency, valid_from, valid_before,
  if(currency = 'KRW', 1, coalesce(quoted, fixed, 0)) AS rate,
  CASE WHEN currency = 'KRW' THEN 'base' WHEN quoted IS NOT NULL THEN 'quote'
    WHEN fixed IS NOT NULL THEN 'fallback' ELSE 'missing' END AS rate_source,
  rate * 0.85 / (1 + tax) AS net_rate
FROM offers
