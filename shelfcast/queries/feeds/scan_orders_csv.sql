-- uses: csv_records
SELECT * EXCLUDE (arrival) FROM csv_records
