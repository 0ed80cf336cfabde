WITH labelled AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file,
    nullif(concat_ws(', ',
      CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
           THEN 'datas de embarque/desembarque ausentes' END,
      CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'desembarque anterior ao embarque' END,
      CASE WHEN trip_distance < 0 THEN 'distância negativa' END,
      CASE WHEN total_amount < 0 THEN 'valor total negativo' END,
      CASE WHEN RatecodeID NOT IN (1, 2, 3, 4, 5, 6) THEN 'tipo de tarifa fora do dicionário' END
    ), '') AS invalid_reason
  FROM trip_records
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, invalid_reason IS NULL AS is_valid_trip, invalid_reason FROM labelled
