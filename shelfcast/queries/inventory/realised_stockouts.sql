-- uses: stockout_costs, forecast_errors
SELECT scenario, product_id, region, stockout_probability, stockout_cost, count(*) AS n_weeks,
    count_if(residual * sqrt(lead_time_weeks) > safety_stock_units)::BIGINT AS short_weeks,
    short_weeks / count(*) AS short_share,
    stockout_cost * short_share / stockout_probability AS realised_stockout_cost
FROM stockout_costs JOIN forecast_errors USING (model, product_id, region)
GROUP BY scenario, product_id, region, stockout_probability, stockout_cost
