-- uses: weekly_demand
SELECT product_id, region, week_start, total_quantity AS y_true,
    lag(total_quantity) OVER (PARTITION BY product_id, region ORDER BY week_start)::DOUBLE AS y_pred
FROM weekly_demand
