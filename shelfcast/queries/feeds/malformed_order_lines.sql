-- uses: csv_fields
SELECT file_name, line_text FROM csv_fields WHERE NOT well_formed
