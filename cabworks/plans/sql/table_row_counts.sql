SELECT 'trip_records' AS table_name, count(*) AS row_count FROM trip_records
UNION ALL SELECT 'bronze_trips', count(*) FROM bronze_trips
UNION ALL SELECT 'payment_codes', count(*) FROM payment_codes
UNION ALL SELECT 'payment_code_changes', count(*) FROM payment_code_changes
UNION ALL SELECT 'landed_files', count(*) FROM landed_files
