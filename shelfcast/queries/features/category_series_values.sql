-- uses: weekly_demand
SELECT category, region, week_start, (category, region) AS series, sum(total_revenue::DECIMAL(18, 2))::DOUBLE AS y
FROM weekly_demand
GROUP BY ALL
