SELECT CAST(VendorID AS INTEGER) AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
       CAST(RatecodeID AS BIGINT) AS rate_code_id, store_and_fwd_flag,
       CAST(PULocationID AS INTEGER) AS pu_location_id, CAST(DOLocationID AS INTEGER) AS do_location_id,
       CAST(payment_type AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       Airport_fee AS airport_fee, cbd_congestion_fee
FROM trip_records
