-- uses: fact_order_lines
SELECT * FROM fact_order_lines
