-- Each account's latest spend and ad revenue per day, which the stream converges to.
-- uses: spend_lines, latest_ad_entries
SELECT 'spend' AS series, account_id, day, 'KRW' AS currency,
  arg_max(rounded, line_id)::DECIMAL(18, 2) AS amount, max(line_id) AS source_id
FROM spend_lines WHERE grain = 'account' AND rounded >= 0 GROUP BY account_id, day
UNION ALL
SELECT 'ad_revenue', account_id, day, 'USD', sum(earned)::DECIMAL(18, 2), pull_id
FROM latest_ad_entries GROUP BY account_id, day, pull_id
