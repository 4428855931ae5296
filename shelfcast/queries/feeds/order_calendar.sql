SELECT order_item_id, ordered_at::DATE AS order_date, year(ordered_at)::INT AS year, month(ordered_at)::INT AS month,
    weekofyear(ordered_at)::INT AS week, (isodow(ordered_at) - 1)::INT AS day_of_week
FROM partner_orders
