SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
       strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_year_month,
       (epoch(date_trunc('second', tpep_dropoff_datetime))
        - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
FROM trip_records
