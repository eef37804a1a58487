-- What each hand entry changed, and its day's profit just after it, with tips as a fourth series.
-- uses: entry_amounts
WITH entered AS (
  SELECT entry_id, day, a.series, note, sum(amount * CASE WHEN currency = 'KRW' THEN 1
    WHEN isfinite(fallback_rate) THEN fallback_rate ELSE 0 END) AS krw
  FROM entry_amounts a JOIN ledger_entries USING (entry_id) LEFT JOIN currency_rules USING (currency)
  WHERE a.series IN ('ad_revenue', 'purchases', 'tips', 'spend') GROUP BY ALL
), replayed AS (
  SELECT e.entry_id, if(count(*) = 1, 'added', 'updated') AS action, e.day, e.series,
    arg_max(p.krw, p.entry_id) FILTER (p.series = e.series AND p.entry_id < e.entry_id) AS old_krw,
    e.krw AS new_krw, arg_max(p.note, p.entry_id) AS day_note,
    coalesce(arg_max(p.krw, p.entry_id) FILTER (p.series = 'ad_revenue'), 0)
      + 0.85 * coalesce(arg_max(p.krw, p.entry_id) FILTER (p.series = 'purchases'), 0)
      + 0.85 * coalesce(arg_max(p.krw, p.entry_id) FILTER (p.series = 'tips'), 0) AS revenue_krw,
    coalesce(arg_max(p.krw, p.entry_id) FILTER (p.series = 'spend'), 0) AS spend_krw
  FROM entered e JOIN entered p ON p.day = e.day AND p.entry_id <= e.entry_id
  GROUP BY e.entry_id, e.day, e.series, e.krw
)
SELECT entry_id, coalesce(action, 'rejected') AS action, replayed.* EXCLUDE (entry_id, action),
  revenue_krw - spend_krw AS profit_krw
FROM (SELECT entry_id FROM ledger_entries) LEFT JOIN replayed USING (entry_id)
