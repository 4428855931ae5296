-- uses: product_lines
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month, category, region,
    count(*) AS order_lines, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products
FROM product_lines
GROUP BY ALL
