-- uses: fact_order_lines, first_valid_lines, received_lines=all_received_lines
SELECT fact_order_lines.*, batch_no
FROM fact_order_lines JOIN first_valid_lines USING (order_item_id)
WHERE batch_no IS NOT NULL
