WITH promises (shipping_mode, days_for_shipment_scheduled) AS (
    VALUES ('Standard Class', 5), ('Second Class', 3), ('First Class', 2), ('Same Day', 1)
)
SELECT order_item_id, shipping_mode, days_for_shipping_real, days_for_shipment_scheduled,
    (days_for_shipping_real > days_for_shipment_scheduled)::INT AS late_delivery_risk,
    CASE WHEN days_for_shipping_real
        BETWEEN DATE '0001-01-01' - ordered_at::DATE AND DATE '9999-12-31' - ordered_at::DATE
        THEN ordered_at::DATE + days_for_shipping_real END AS shipping_date
FROM partner_orders LEFT JOIN promises USING (shipping_mode)
