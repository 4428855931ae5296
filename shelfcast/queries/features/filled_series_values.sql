-- uses: weekly_demand_filled
SELECT *, (product_id, region) AS series, total_quantity AS y FROM weekly_demand_filled
