SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file FROM trip_records
WHERE tpep_pickup_datetime IS NOT NULL
  AND strftime(tpep_pickup_datetime, '%Y-%m') = regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1)
