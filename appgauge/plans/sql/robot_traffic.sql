-- uses: flat_events
SELECT app, table_date, is_intraday, count(*) AS events, count(*) FILTER (NOT human) AS robots
FROM flat_events GROUP BY ALL
