-- uses: history_features
SELECT product_id, region, week_start, isoyear(week_start)::INT AS iso_year, weekofyear(week_start)::INT AS iso_week,
    total_quantity, yoy_qty, yoy_growth
FROM history_features
