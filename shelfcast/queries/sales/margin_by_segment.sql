-- uses: product_lines
SELECT category, customer_segment,
    round((100 * sum(profit) / nullif(sum(revenue), 0))::DECIMAL(38, 11), 1)::DOUBLE AS margin_pct,
    sum(profit)::DOUBLE AS total_profit, sum(revenue)::DOUBLE AS total_revenue, count(*) AS order_lines
FROM product_lines
GROUP BY ALL
