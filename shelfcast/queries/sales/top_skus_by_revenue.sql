-- uses: product_lines
SELECT product_id, product_name, category, sum(revenue)::DOUBLE AS total_revenue,
    sum(quantity)::BIGINT AS total_units_sold,
    round((100 * sum(profit) / nullif(sum(revenue), 0))::DECIMAL(38, 11), 1)::DOUBLE AS avg_margin_pct
FROM product_lines
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
LIMIT 10
