-- uses: weekly_demand, forecast_errors
SELECT week_start, product_id, product_name, category, region, total_quantity AS actual_demand, y_pred AS forecast
FROM weekly_demand
LEFT JOIN (SELECT * FROM forecast_errors WHERE model = 'Challenger') USING (week_start, product_id, category, region)
