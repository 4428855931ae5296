-- uses: weekly_demand
-- The weeks of the series long enough to backtest, with both training sizes.
SELECT *, n_weeks * 3 // 4 AS train_size, if(n_weeks <= 56, n_weeks - 4, greatest(train_size, 56)) AS smoothing_size
FROM (
    SELECT product_id, region, category, week_start, total_quantity,
        row_number() OVER (PARTITION BY product_id, region ORDER BY week_start) AS position,
        count(*) OVER (PARTITION BY product_id, region) AS n_weeks
    FROM weekly_demand
)
WHERE n_weeks >= 20
