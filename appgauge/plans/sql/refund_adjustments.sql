-- uses: uncovered_refunds, conversion_rates
SELECT app, day, count(*) AS refunds, 0 - sum(amount * coalesce(net_rate, 0)) AS adjustment_krw
FROM uncovered_refunds u
LEFT JOIN conversion_rates r ON r.currency = u.currency AND day >= valid_from AND day < valid_before
GROUP BY app, day
