SELECT count(*) AS row_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT category) AS n_categories, count(DISTINCT product_id) AS n_products,
    count(DISTINCT region) AS n_regions, sum(sales) FILTER (isfinite(sales)) AS total_sales
FROM raw_orders
