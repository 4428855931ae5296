-- uses: weekly_demand, received_lines=csv_records
SELECT * FROM weekly_demand
