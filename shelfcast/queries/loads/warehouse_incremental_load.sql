-- uses: weekly_demand, received_lines=all_received_lines
SELECT * FROM weekly_demand
