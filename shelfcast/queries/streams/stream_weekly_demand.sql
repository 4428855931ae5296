-- uses: weekly_demand
SELECT * FROM weekly_demand
