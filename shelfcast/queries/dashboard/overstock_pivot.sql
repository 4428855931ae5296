-- uses: view_cost_heatmap
WITH cells AS (
    SELECT category, unnest((SELECT list(DISTINCT region) FROM view_cost_heatmap)) AS region
    FROM (SELECT DISTINCT category FROM view_cost_heatmap)
)
SELECT category, region, coalesce(total_overstock_cost_baseline / 1000, 0) AS overstock_cost_k
FROM cells LEFT JOIN view_cost_heatmap USING (category, region)
