-- uses: fact_order_lines
SELECT region, shipping_mode, count(*) AS shipments,
    round((100 * avg(late_delivery_risk))::DECIMAL(38, 11), 1)::DOUBLE AS late_pct,
    round(avg(days_for_shipping_real)::DECIMAL(38, 11), 1)::DOUBLE AS avg_actual_days,
    round(avg(days_for_shipment_scheduled)::DECIMAL(38, 11), 1)::DOUBLE AS avg_scheduled_days
FROM fact_order_lines
GROUP BY ALL
