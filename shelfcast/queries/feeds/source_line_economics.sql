WITH invoiced AS (
    SELECT order_item_id,
        try_cast(order_item_discount_rate AS DECIMAL(12, 8)) AS discount,
        round(try_cast(unit_price AS DECIMAL(20, 8)) * (1 - discount), 2) AS paid,
        paid * order_item_quantity AS total,
        round((paid - try_cast(unit_cost AS DECIMAL(20, 8))) * order_item_quantity, 2) AS profit
    FROM partner_orders
)
SELECT order_item_id, paid::DOUBLE AS order_item_product_price, total::DOUBLE AS order_item_total,
    CASE WHEN total <= 0 THEN 0 ELSE round((profit / total)::DECIMAL(38, 12), 4) END::DOUBLE AS order_item_profit_ratio,
    profit::DOUBLE AS benefit_per_order, total::DOUBLE AS sales
FROM invoiced
