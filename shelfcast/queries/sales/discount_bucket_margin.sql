-- uses: fact_order_lines
SELECT
    if(discount_rate = 0, '0% (no discount)',
        ['1-5%', '6-10%', '11-20%', '>20%'][1 + len([top FOR top IN [0.05, 0.10, 0.20] IF discount_rate > top])]
    ) AS discount_bucket,
    count(*) AS order_lines,
    round((100 * avg(profit_ratio::DECIMAL(20, 8)))::DECIMAL(38, 11), 1)::DOUBLE AS avg_profit_margin_pct,
    round(sum(line_profit::DECIMAL(18, 2)))::DOUBLE AS total_profit,
    round(sum(line_total::DECIMAL(18, 2)))::DOUBLE AS total_revenue
FROM fact_order_lines
GROUP BY ALL
