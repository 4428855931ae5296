-- uses: forecast_accuracy, series_demand_stats
SELECT if(model = 'Incumbent', 'baseline', 'improved') AS scenario, product_id, region, model, avg_weekly_demand,
    greatest(residual_std, 0.1) AS residual_std
FROM forecast_accuracy JOIN series_demand_stats USING (product_id, region)
WHERE model IN ('Incumbent', 'Challenger')
