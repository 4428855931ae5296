-- uses: stockout_costs, policy_cases=service_level_cases
SELECT scenario, service_level_pct, z, count(*) AS n_series, sum(safety_stock_units) AS total_safety_stock,
    sum(overstock_cost) AS overstock_cost, sum(stockout_cost) AS stockout_cost, sum(total_cost) AS total_cost
FROM stockout_costs
GROUP BY ALL
