SELECT source_file, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period, count(*) AS rows
FROM trip_records
WHERE tpep_pickup_datetime IS NULL
   OR strftime(tpep_pickup_datetime, '%Y-%m') <> regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1)
GROUP BY ALL
