-- uses: priced_policies
SELECT scenario, product_id, region, avg_weekly_demand, residual_std, unit_cost, lead_time_weeks, catalog_missing,
    safety_stock_units, reorder_point_units, annual_demand, eoq_units, annual_holding_cost, annual_order_cost,
    total_annual_inventory_cost, service_level, holding_rate
FROM priced_policies
