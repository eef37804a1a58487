-- The amounts of every readable hand entry, whatever its series.
WITH tokens AS (
  SELECT entry_id, series, TRY_CAST(regexp_extract(entry_date,
    '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS day,
    len(parts) AS n, unnest(parts) AS token
  FROM (SELECT *, regexp_extract_all(amount_text, '[^ ]+') AS parts FROM ledger_entries)
), parsed AS (
  SELECT *, n = 1 AND NOT contains(token, ':') AS is_bare,
    if(is_bare, 'KRW', nullif(upper(regexp_extract(token, '^([A-Za-z]{3}):', 1)), '')) AS currency,
    (1000000 * TRY_CAST(regexp_extract(replace(replace(if(is_bare, token, token[5:]), ',', ''), '원',
      ''),
      '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AS DECIMAL(22, 6)))::HUGEINT AS micros
  FROM tokens WHERE day >= DATE '0001-01-01'
), readable AS (
  SELECT *, (sign(micros) * (abs(micros) // 10000
    + (abs(micros) % 10000 > 5000 OR abs(micros) % 20000 = 15000)::INT))::BIGINT AS cents
  FROM parsed QUALIFY bool_and(currency IS NOT NULL
    AND micros IS NOT NULL) OVER (PARTITION BY entry_id)
)
SELECT day, series, currency, sum(cents * 0.01)::DECIMAL(18, 2) AS amount, entry_id
FROM readable GROUP BY day, series, currency, entry_id
