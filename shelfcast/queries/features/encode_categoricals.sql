-- uses: weekly_demand
SELECT *,
    (dense_rank() OVER (ORDER BY product_id) - 1)::INT AS product_id_enc,
    (dense_rank() OVER (ORDER BY category) - 1)::INT AS category_enc,
    (dense_rank() OVER (ORDER BY region) - 1)::INT AS region_enc
FROM (SELECT DISTINCT product_id, region, category FROM weekly_demand)
