-- uses: checked_lines
-- The first valid sending of each line, priced in decimal arithmetic.
SELECT * EXCLUDE (late_delivery_risk),
    coalesce(late_delivery_risk, 0) AS late_delivery_risk,
    order_item_quantity AS quantity,
    least(order_item_discount_rate, 0.5) AS discount_rate,
    unit_price::DECIMAL(20, 8) * (1 - discount_rate::DECIMAL(12, 8)) AS paid,
    round(paid, 4)::DOUBLE AS sale_price,
    round(paid * quantity, 2)::DOUBLE AS line_total,
    round((paid - unit_cost::DECIMAL(20, 8)) * quantity, 2)::DOUBLE AS line_profit,
    CASE WHEN isfinite(order_item_profit_ratio) THEN order_item_profit_ratio END AS profit_ratio
FROM (
    SELECT * FROM checked_lines
    WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY arrival) = 1
)
