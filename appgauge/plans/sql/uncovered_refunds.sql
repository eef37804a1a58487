-- The priced refunds of real purchases that no sales report deducts.
-- uses: settled_refunds, report_reach
SELECT app, event_day AS day, currency, amount FROM settled_refunds, report_reach
WHERE status = 'priced' AND NOT is_test AND NOT (event_day <= reported_until
  AND (app <> 'harbor' OR list_contains(report_months, strftime(event_day, '%Y%m'))))
