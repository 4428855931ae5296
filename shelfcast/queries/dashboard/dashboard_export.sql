-- uses: view_forecast_vs_actual, view_cost_heatmap, view_kpi_summary, view_model_accuracy, weekly_demand
SELECT 'view1_forecast_vs_actual' AS export_name, count(*) AS row_count, 7 AS column_count FROM view_forecast_vs_actual
UNION ALL SELECT 'view2_overstock_heatmap', count(*), 12 FROM view_cost_heatmap
UNION ALL SELECT 'view3_kpi_summary', count(*), 4 FROM view_kpi_summary
UNION ALL SELECT 'view4_model_accuracy', count(*), 9 FROM view_model_accuracy
UNION ALL SELECT 'weekly_demand_full', count(*), 13 FROM weekly_demand
