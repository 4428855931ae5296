-- uses: weekly_demand
WITH spread AS (
    SELECT product_id, product_name, category, count(*) AS week_count,
        avg(total_quantity) AS mean, max(total_quantity) AS high, min(total_quantity) AS low
    FROM weekly_demand
    GROUP BY ALL
)
SELECT product_id, product_name, category, week_count,
    round(mean::DECIMAL(38, 10), 1)::DOUBLE AS avg_weekly_demand, high AS max_weekly_demand, low AS min_weekly_demand,
    round(((high - low) / mean)::DECIMAL(38, 12), 3)::DOUBLE AS demand_range_ratio
FROM spread
