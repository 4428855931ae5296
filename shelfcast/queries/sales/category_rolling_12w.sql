-- uses: category_weekly_units
SELECT *,
    sum(weekly_units) OVER (PARTITION BY category ORDER BY week_start ROWS 11 PRECEDING)::BIGINT AS rolling_12w_units
FROM category_weekly_units
