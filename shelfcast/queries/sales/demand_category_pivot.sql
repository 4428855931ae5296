-- uses: category_weekly_units
WITH cells AS (
    SELECT week_start, unnest((SELECT list(DISTINCT category) FROM category_weekly_units)) AS category
    FROM (SELECT DISTINCT week_start FROM category_weekly_units)
)
SELECT week_start, category, coalesce(weekly_units, 0) AS units
FROM cells LEFT JOIN category_weekly_units USING (week_start, category)
