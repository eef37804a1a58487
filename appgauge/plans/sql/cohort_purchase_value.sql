-- uses: install_cohorts, settled_events, conversion_rates
SELECT c.app, cohort_day, day_n, count(DISTINCT c.user_pseudo_id) AS base,
  count(DISTINCT p.user_pseudo_id) AS payers, coalesce(sum(p.net), 0) AS net_krw,
  net_krw / base AS value_per_install
FROM (SELECT *, unnest([0, 7, 30]) AS day_n FROM install_cohorts) c
LEFT JOIN (
  SELECT app, user_pseudo_id, table_date, amount * r.net_rate AS net
  FROM settled_events e LEFT JOIN conversion_rates r
    ON r.currency = upper(e.currency) AND event_day >= r.valid_from AND event_day < r.valid_before
  WHERE event_name = 'purchase' AND amount > 0 AND e.currency <> '' AND device_model IS DISTINCT
  FROM 'TD-100'
) p ON p.app = c.app AND p.user_pseudo_id = c.user_pseudo_id
  AND p.table_date BETWEEN cohort_day AND cohort_day + day_n
WHERE cohort_day + day_n <= last_day GROUP BY c.app, cohort_day, day_n
