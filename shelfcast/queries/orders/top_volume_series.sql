-- uses: weekly_demand
WITH ranked AS (
    SELECT product_id, sum(total_quantity)::BIGINT AS product_units,
        row_number() OVER (ORDER BY sum(total_quantity) DESC, product_id)::INT AS product_rank
    FROM weekly_demand
    GROUP BY product_id
)
SELECT week_start, product_id, region, category, total_quantity, product_units, product_rank
FROM weekly_demand JOIN ranked USING (product_id)
WHERE product_rank <= 20
