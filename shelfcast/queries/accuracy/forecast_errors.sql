-- uses: weekly_demand
WITH latest AS (
    SELECT model, product_id, region, week_start, greatest(arg_max(y_pred, (issued_at, forecast_id)), 0) AS y_pred
    FROM outside_forecasts
    WHERE model IS NOT NULL AND isfinite(y_pred)
    GROUP BY ALL
)
SELECT model, product_id, region, week_start, category, total_quantity AS y_true, y_pred,
    total_quantity - y_pred AS residual
FROM latest JOIN weekly_demand USING (product_id, region, week_start)
