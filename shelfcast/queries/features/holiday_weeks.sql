-- uses: holiday_calendar
WITH covered AS (
    SELECT holiday, ds + unnest(generate_series(coalesce(lower_window, 0), coalesce(upper_window, 0)))::INT AS day
    FROM (SELECT * FROM holiday_calendar UNION ALL BY NAME SELECT * FROM trade_holidays)
    WHERE holiday IS NOT NULL AND ds IS NOT NULL
)
SELECT holiday, date_trunc('week', day)::DATE AS week_start, count(DISTINCT day)::INT AS n_days
FROM covered
GROUP BY ALL
