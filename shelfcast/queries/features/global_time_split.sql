-- uses: feature_matrix
WITH complete AS (
    SELECT product_id, region, week_start, total_quantity,
        lag(is_promo_week) OVER series AS prev_is_promo_week,
        lag(supply_disruption) OVER series AS prev_supply_disruption,
        lag(demand_momentum) OVER series AS prev_demand_momentum
    FROM feature_matrix
    WINDOW series AS (PARTITION BY product_id, region ORDER BY week_start)
    QUALIFY lag_12w IS NOT NULL AND yoy_qty IS NOT NULL
)
SELECT *, week_start <= cutoff_week AS is_train
FROM (
    SELECT *, (SELECT list_sort(list(week_start))[greatest(1, count(*) * 3 // 4)] FROM complete) AS cutoff_week
    FROM complete
)
