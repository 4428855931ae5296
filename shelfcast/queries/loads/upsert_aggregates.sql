-- uses: weekly_demand, warehouse_incremental_load
SELECT week_start, product_id, region,
    CASE WHEN stored.total_quantity IS NULL THEN 'insert' ELSE 'update' END AS action,
    stored.total_quantity AS old_quantity, fresh.total_quantity AS new_quantity,
    stored.total_revenue AS old_revenue, fresh.total_revenue AS new_revenue,
    stored.order_count AS old_order_count, fresh.order_count AS new_order_count
FROM (SELECT * FROM warehouse_incremental_load EXCEPT SELECT * FROM weekly_demand) AS fresh
LEFT JOIN weekly_demand AS stored USING (week_start, product_id, region)
