-- uses: fact_order_lines, dim_products, dim_geography, weekly_demand, monthly_sku
SELECT 'raw_orders' AS table_name, count(*) AS row_count FROM raw_orders
UNION ALL SELECT 'fact_order_lines', count(*) FROM fact_order_lines
UNION ALL SELECT 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'agg_weekly_demand', count(*) FROM weekly_demand
UNION ALL SELECT 'agg_monthly_sku', count(*) FROM monthly_sku
