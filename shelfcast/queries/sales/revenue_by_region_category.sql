-- uses: product_lines
SELECT region, category, sum(revenue)::DOUBLE AS total_revenue, sum(profit)::DOUBLE AS total_profit,
    sum(quantity)::BIGINT AS total_units
FROM product_lines
GROUP BY ALL
