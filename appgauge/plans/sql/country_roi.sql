-- Users, payers and what they cost, by the country in which they were first seen.
-- uses: settled_events, market_costs, country_names
WITH people AS (
  SELECT arg_min(e.country, (event_timestamp, e.country)) AS country,
    bool_or(event_name = 'purchase') AS pays,
    min(event_date) BETWEEN (SELECT strftime(min(first_day), '%Y%m%d') FROM market_costs)
      AND (SELECT strftime(max(last_day), '%Y%m%d') FROM market_costs) AS in_range
  FROM settled_events e WHERE user_pseudo_id IS NOT NULL
    AND table_date BETWEEN '2025-01-19' AND '2025-03-20'
  GROUP BY app, user_pseudo_id
)
SELECT country, iso_code, count(*) AS users, count(*) FILTER (pays) AS payers,
  1000 * payers / users AS payers_per_1k,
  coalesce(m.cost, 0) AS cost, count(*) FILTER (in_range) AS win_users,
  count(*) FILTER (in_range AND pays) AS win_payers,
  round_even(nullif(m.cost, 0) / nullif(win_users, 0), 0)::BIGINT AS cpi,
  round_even(nullif(m.cost, 0) / nullif(win_payers, 0), 0)::BIGINT AS cost_per_payer,
  round_even(nullif(m.cost, 0) * users / nullif(win_users * payers, 0), 0)::BIGINT AS expected_cost
FROM people LEFT JOIN country_names USING (country) LEFT JOIN market_costs m USING (iso_code)
GROUP BY country, iso_code, m.cost
