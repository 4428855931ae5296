-- uses: weekly_demand
WITH calendar AS (
    SELECT product_id, region, category,
        unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
    FROM weekly_demand
    GROUP BY product_id, region, category
)
SELECT week_start, product_id, region, category,
    coalesce(total_quantity, 0) AS total_quantity,
    coalesce(total_revenue, 0) AS total_revenue,
    coalesce(order_count, 0) AS order_count,
    product_name IS NULL AS is_filled
FROM calendar LEFT JOIN weekly_demand USING (product_id, region, category, week_start)
