-- uses: weekly_demand
SELECT product_id, region, count(*) AS n_weeks,
    avg(total_quantity) AS avg_weekly_demand, stddev_samp(total_quantity) AS weekly_std
FROM weekly_demand
GROUP BY ALL
