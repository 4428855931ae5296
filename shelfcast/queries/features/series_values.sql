-- uses: weekly_demand
-- The rows to derive history features for: a series key, its weeks and the target y.
SELECT *, (product_id, region) AS series, total_quantity AS y FROM weekly_demand
