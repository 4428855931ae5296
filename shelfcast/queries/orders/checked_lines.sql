-- uses: received_lines
-- Every received row, with the reason why it is invalid, if it is.
SELECT *,
    CASE
        WHEN order_item_id IS NULL OR order_id IS NULL OR order_date IS NULL OR order_status IS NULL
            OR shipping_mode IS NULL OR product_id IS NULL OR order_item_quantity IS NULL
            OR region IS NULL OR market IS NULL OR customer_segment IS NULL
            OR (isfinite(unit_price) AND isfinite(unit_cost) AND isfinite(order_item_discount_rate)) IS NOT TRUE
            THEN 'missing_field'
        WHEN order_item_quantity <= 0 OR unit_price <= 0 OR unit_cost <= 0 THEN 'not_positive'
        WHEN order_status = 'Cancelled' THEN 'cancelled'
    END AS reason
FROM received_lines
