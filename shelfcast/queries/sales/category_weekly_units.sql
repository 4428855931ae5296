-- uses: weekly_demand
SELECT week_start, category, sum(total_quantity)::BIGINT AS weekly_units FROM weekly_demand GROUP BY ALL
