WITH delivered AS (
  SELECT source_file, VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime,
         passenger_count, trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee, 1 AS d, 0 AS b
  FROM trip_records WHERE source_file IN (SELECT source_file FROM bronze_trips)
), loaded AS (
  SELECT source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, airport_fee,
         cbd_congestion_fee, 0 AS d, 1 AS b
  FROM bronze_trips
), per_row AS (
  SELECT source_file, sum(d) AS d, sum(b) AS b
  FROM (SELECT * FROM delivered UNION ALL SELECT * FROM loaded)
  GROUP BY source_file, vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee
)
SELECT source_file AS file_name, sum(d)::BIGINT AS delivered_rows, sum(b)::BIGINT AS bronze_rows,
       sum(greatest(d - b, 0))::BIGINT AS added_rows, sum(greatest(b - d, 0))::BIGINT AS removed_rows,
       sum(least(d, b))::BIGINT AS unchanged_rows
FROM per_row GROUP BY source_file
