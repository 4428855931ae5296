-- uses: fact_order_lines
SELECT date_trunc('week', order_date)::DATE AS week_start, region, shipping_mode, count(*) AS shipments,
    round((100 * avg(late_delivery_risk))::DECIMAL(38, 11), 2)::DOUBLE AS late_delivery_pct
FROM fact_order_lines
GROUP BY ALL
HAVING late_delivery_pct > 25
