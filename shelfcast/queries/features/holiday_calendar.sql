-- uses: fact_order_lines
WITH days AS (
    SELECT unnest(generate_series(
        make_date(year(min(order_date)), 1, 1), make_date(year(max(order_date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS ds
    FROM fact_order_lines
), rules (holiday, rule, lower_window, upper_window) AS (
    VALUES ('New Year''s Day', 'Jan 01', -1, 1), ('MLK Day', 'Jan Mon 3', 0, 0), ('Presidents Day', 'Feb Mon 3', 0, 0),
        ('Memorial Day', 'May Mon last', -1, 0), ('Independence Day', 'Jul 04', -1, 2),
        ('Labor Day', 'Sep Mon 1', -1, 0), ('Thanksgiving', 'Nov Thu 4', -2, 1),
        ('Black Friday', 'after Nov Thu 4', 0, 3), ('Christmas', 'Dec 25', -3, 1)
), described AS (
    SELECT ds, unnest([
        strftime(ds, '%b %d'),
        strftime(ds, '%b %a ') || ((day(ds) + 6) // 7),
        if(month(ds + 7) <> month(ds), strftime(ds, '%b %a last'), NULL),
        strftime(ds - 1, 'after %b %a ') || ((day(ds - 1) + 6) // 7)
    ]) AS rule
    FROM days
)
SELECT holiday, ds, lower_window, upper_window FROM described JOIN rules USING (rule)
