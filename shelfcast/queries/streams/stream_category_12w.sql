-- uses: product_lines
SELECT category, window_start, window_start + 84 AS window_end,
    count(*) AS order_lines, sum(quantity)::BIGINT AS units, sum(revenue)::DOUBLE AS revenue
FROM (SELECT *, date_trunc('week', order_date)::DATE - 7 * unnest(range(12))::INT AS window_start FROM product_lines)
GROUP BY ALL
