WITH timed AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file,
         (epoch(date_trunc('second', tpep_dropoff_datetime))
          - epoch(date_trunc('second', tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
  FROM trip_records
), labelled AS (
  SELECT *, nullif(concat_ws(', ',
      CASE WHEN trip_duration_minutes > 360 THEN 'duração acima de 6 horas' END,
      CASE WHEN trip_distance > 100 THEN 'distância acima de 100 milhas' END,
      CASE WHEN passenger_count = 0 THEN 'sem passageiro registrado' END,
      CASE WHEN trip_distance = 0 AND fare_amount > 0 THEN 'distância zero com tarifa cobrada' END
    ), '') AS anomaly_reason
  FROM timed
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee, source_file, trip_duration_minutes, anomaly_reason IS NOT NULL AS is_anomaly, anomaly_reason FROM labelled
