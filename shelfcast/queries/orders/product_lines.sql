-- uses: fact_order_lines, dim_products
-- The fact lines of known products, with their money as decimals.
SELECT lines.*, product_name, category,
    line_total::DECIMAL(18, 2) AS revenue, line_profit::DECIMAL(18, 2) AS profit
FROM fact_order_lines AS lines JOIN dim_products USING (product_id)
