-- uses: impact_by_sku, dim_products, weekly_demand
WITH costs AS (
    SELECT category, region, count(*) AS n_skus, round(avg(savings)) + 0 AS savings_per_sku,
        round(sum(COLUMNS('_cost_|^savings$')::DECIMAL(38, 8)), 2)::DOUBLE
    FROM impact_by_sku JOIN dim_products USING (product_id)
    GROUP BY category, region
), demand AS (
    SELECT category, region, round(avg(total_quantity)::DECIMAL(38, 10), 2)::DOUBLE AS avg_weekly_demand,
        sum(total_quantity)::BIGINT AS total_units_sold, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS total_revenue
    FROM weekly_demand
    GROUP BY ALL
)
SELECT category, region,
    overstock_cost_baseline AS total_overstock_cost_baseline, overstock_cost_improved AS total_overstock_cost_improved,
    stockout_cost_baseline AS total_stockout_cost_baseline, stockout_cost_improved AS total_stockout_cost_improved,
    savings AS total_savings, n_skus, avg_weekly_demand, total_units_sold, total_revenue, savings_per_sku
FROM costs JOIN demand USING (category, region)
