-- uses: fact_order_lines, dim_products, weekly_demand, monthly_sku
WITH fact AS (
    SELECT product_id, count(*) AS lines, sum(quantity) AS units, sum(line_total::DECIMAL(18, 2)) AS revenue
    FROM fact_order_lines GROUP BY ALL
), weekly AS (
    SELECT product_id, sum(total_quantity) AS units, sum(total_revenue::DECIMAL(18, 2)) AS revenue
    FROM weekly_demand GROUP BY ALL
), monthly AS (
    SELECT product_id, sum(total_quantity) AS units, sum(total_revenue::DECIMAL(18, 2)) AS revenue
    FROM monthly_sku GROUP BY ALL
)
SELECT product_id, product_id IN (SELECT product_id FROM dim_products) AS in_dimension,
    fact.lines AS fact_lines,
    fact.units::BIGINT AS fact_units,
    coalesce(weekly.units, 0)::BIGINT AS weekly_units,
    coalesce(monthly.units, 0)::BIGINT AS monthly_units,
    fact.revenue::DOUBLE AS fact_revenue,
    coalesce(weekly.revenue, 0)::DOUBLE AS weekly_revenue,
    coalesce(monthly.revenue, 0)::DOUBLE AS monthly_revenue
FROM fact LEFT JOIN weekly USING (product_id) LEFT JOIN monthly USING (product_id)
