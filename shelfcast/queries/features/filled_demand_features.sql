-- uses: history_features, series_values=filled_series_values
SELECT product_id, region, week_start, total_quantity, lag_1w, lag_2w, lag_4w, lag_8w, lag_12w, roll_min_4w,
    roll_max_4w, yoy_qty, roll_mean_4w, roll_std_4w, roll_mean_8w, roll_std_8w, roll_mean_12w, roll_std_12w,
    trend_slope_8w, yoy_growth, demand_momentum
FROM history_features
