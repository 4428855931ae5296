-- uses: monthly_sku, received_lines=all_received_lines
SELECT * FROM monthly_sku
