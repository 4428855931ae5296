-- uses: priced_policies
SELECT product_id, region,
    b.safety_stock_units AS safety_stock_units_baseline, i.safety_stock_units AS safety_stock_units_improved,
    b.annual_holding_cost AS annual_holding_cost_baseline, i.annual_holding_cost AS annual_holding_cost_improved,
    b.total_annual_inventory_cost AS total_annual_inventory_cost_baseline,
    i.total_annual_inventory_cost AS total_annual_inventory_cost_improved,
    b.residual_std AS residual_std_baseline, i.residual_std AS residual_std_improved,
    (b.holding + b.ordering - i.holding - i.ordering)::DOUBLE AS annual_savings,
    round((100 * annual_savings / nullif(b.total_annual_inventory_cost, 0))::DECIMAL(38, 11), 1)::DOUBLE AS savings_pct
FROM priced_policies AS b JOIN priced_policies AS i USING (product_id, region)
WHERE b.scenario = 'baseline' AND i.scenario = 'improved'
