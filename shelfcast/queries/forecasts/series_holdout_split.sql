-- uses: numbered_weeks
SELECT product_id, region, week_start, position, n_weeks,
    position <= train_size AS is_train, position <= smoothing_size AS is_smoothing_train,
    CASE WHEN n_weeks < 60 THEN 'naive' WHEN n_weeks < 139 THEN 'trend' ELSE 'seasonal' END AS route
FROM numbered_weeks
