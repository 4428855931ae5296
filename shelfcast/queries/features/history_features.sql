-- uses: series_values
WITH earlier AS (
    SELECT *, list_reverse(list(y) OVER (PARTITION BY series ORDER BY week_start ROWS 12 PRECEDING))[2:] AS past
    FROM series_values
), last_year AS (
    SELECT series, yearweek(week_start) + 100 AS compared_in, y AS yoy_qty FROM series_values
)
SELECT earlier.*,
    past[1] AS lag_1w, past[2] AS lag_2w, past[4] AS lag_4w, past[8] AS lag_8w, past[12] AS lag_12w,
    if(len(past) >= 2, list_avg(past[:4]), NULL) AS roll_mean_4w,
    if(len(past) >= 2, list_stddev_samp(past[:4]), 0) AS roll_std_4w,
    if(len(past) >= 4, list_avg(past[:8]), NULL) AS roll_mean_8w,
    if(len(past) >= 4, list_stddev_samp(past[:8]), 0) AS roll_std_8w,
    if(len(past) >= 6, list_avg(past), NULL) AS roll_mean_12w,
    if(len(past) >= 6, list_stddev_samp(past), 0) AS roll_std_12w,
    if(len(past) >= 2, list_min(past[:4]), NULL) AS roll_min_4w,
    if(len(past) >= 2, list_max(past[:4]), NULL) AS roll_max_4w,
    least(len(past), 8) AS points,
    list_sum([value * (points + 1 - 2 * age) FOR value, age IN past[:8]]) AS moment,
    if(points >= 3, 6 * moment / (points ** 3 - points), NULL) AS trend_slope_8w,
    yoy_qty,
    (y - yoy_qty) / nullif(yoy_qty, 0) AS yoy_growth,
    (y - past[4]) / nullif(past[4], 0) AS demand_momentum
FROM earlier LEFT JOIN last_year ON earlier.series = last_year.series AND yearweek(week_start) = compared_in
