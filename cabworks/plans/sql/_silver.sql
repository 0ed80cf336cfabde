-- Silver rows of every landed period, stated in plain SQL: the rows of each
-- landed file whose pickup lies in the file's month, with the lookup's flag,
-- time columns, validity and anomaly labels and valid revenue.
landed_periods AS (
  SELECT regexp_extract(file_name, '(\d{4}-\d{2})\.parquet$', 1) AS period FROM landed_files
), raw_rows AS (
  SELECT t.*, regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) AS file_period
  FROM trip_records t
), kept AS (
  SELECT * FROM raw_rows
  WHERE tpep_pickup_datetime IS NOT NULL
    AND strftime(tpep_pickup_datetime, '%Y-%m') = file_period
    AND file_period IN (SELECT period FROM landed_periods)
), timed AS (
  SELECT k.*, p.is_valid_payment,
         CAST(k.tpep_pickup_datetime AS DATE) AS pickup_date,
         strftime(k.tpep_pickup_datetime, '%Y-%m') AS pickup_year_month,
         (epoch(date_trunc('second', k.tpep_dropoff_datetime))
          - epoch(date_trunc('second', k.tpep_pickup_datetime))) / 60.0 AS trip_duration_minutes
  FROM kept k LEFT JOIN payment_codes p ON k.payment_type = p.payment_type
), labelled AS (
  SELECT *,
    nullif(concat_ws(', ',
      CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL
           THEN 'datas de embarque/desembarque ausentes' END,
      CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'desembarque anterior ao embarque' END,
      CASE WHEN trip_distance < 0 THEN 'distância negativa' END,
      CASE WHEN total_amount < 0 THEN 'valor total negativo' END,
      CASE WHEN RatecodeID NOT IN (1, 2, 3, 4, 5, 6) THEN 'tipo de tarifa fora do dicionário' END
    ), '') AS invalid_reason,
    nullif(concat_ws(', ',
      CASE WHEN trip_duration_minutes > 360 THEN 'duração acima de 6 horas' END,
      CASE WHEN trip_distance > 100 THEN 'distância acima de 100 milhas' END,
      CASE WHEN passenger_count = 0 THEN 'sem passageiro registrado' END,
      CASE WHEN trip_distance = 0 AND fare_amount > 0 THEN 'distância zero com tarifa cobrada' END
    ), '') AS anomaly_reason
  FROM timed
), silver AS (
  SELECT VendorID AS vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
         trip_distance, RatecodeID AS rate_code_id, store_and_fwd_flag,
         PULocationID AS pu_location_id, DOLocationID AS do_location_id, payment_type,
         fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge,
         total_amount, congestion_surcharge, Airport_fee AS airport_fee, cbd_congestion_fee,
         pickup_date, pickup_year_month, trip_duration_minutes, is_valid_payment,
         CASE WHEN is_valid_payment THEN total_amount ELSE 0.0 END AS valid_revenue,
         invalid_reason IS NULL AS is_valid_trip, invalid_reason,
         anomaly_reason IS NOT NULL AS is_anomaly, anomaly_reason
  FROM labelled
)
