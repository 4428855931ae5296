-- uses: stockout_costs
SELECT scenario, product_id, region, safety_stock_units, stockout_probability, stockout_cost, overstock_cost, total_cost
FROM stockout_costs
