-- uses: inventory_policy
SELECT scenario, count(*) AS n_series,
    sum(safety_stock_units) AS total_safety_stock, avg(safety_stock_units) AS avg_safety_stock,
    sum(annual_holding_cost) AS total_holding_cost, sum(annual_order_cost) AS total_order_cost,
    sum(total_annual_inventory_cost) AS total_inventory_cost
FROM inventory_policy
GROUP BY scenario
