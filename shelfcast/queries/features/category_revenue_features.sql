-- uses: history_features, series_values=category_series_values
SELECT category, region, week_start, y AS total_revenue, lag_1w, lag_2w, lag_4w, lag_8w, lag_12w, roll_min_4w,
    roll_max_4w, yoy_qty AS yoy_revenue, roll_mean_4w, roll_std_4w, roll_mean_8w, roll_std_8w, roll_mean_12w,
    roll_std_12w, trend_slope_8w, yoy_growth, demand_momentum
FROM history_features
