WITH named AS (
    SELECT file_name, regexp_extract(file_name, '([0-9]{4}-[0-9]{2})[.]parquet$', 1) AS period,
           unnest([
           'VendorID',
           'tpep_pickup_datetime',
           'tpep_dropoff_datetime',
           'passenger_count',
           'trip_distance',
           'RatecodeID',
           'store_and_fwd_flag',
           'PULocationID',
           'DOLocationID',
           'payment_type',
           'fare_amount',
           'extra',
           'mta_tax',
           'tip_amount',
           'tolls_amount',
           'improvement_surcharge',
           'total_amount',
           'congestion_surcharge',
           'Airport_fee',
           'cbd_congestion_fee']) AS column_name
    FROM landed_files
), cells AS (
    SELECT source_file,
           unnest([
           'VendorID',
           'tpep_pickup_datetime',
           'tpep_dropoff_datetime',
           'passenger_count',
           'trip_distance',
           'RatecodeID',
           'store_and_fwd_flag',
           'PULocationID',
           'DOLocationID',
           'payment_type',
           'fare_amount',
           'extra',
           'mta_tax',
           'tip_amount',
           'tolls_amount',
           'improvement_surcharge',
           'total_amount',
           'congestion_surcharge',
           'Airport_fee',
           'cbd_congestion_fee']) AS column_name,
           unnest([
           CAST(VendorID AS VARCHAR),
           CAST(tpep_pickup_datetime AS VARCHAR),
           CAST(tpep_dropoff_datetime AS VARCHAR),
           CAST(passenger_count AS VARCHAR),
           CAST(trip_distance + 0.0 AS VARCHAR),
           CAST(RatecodeID AS VARCHAR),
           CAST(store_and_fwd_flag AS VARCHAR),
           CAST(PULocationID AS VARCHAR),
           CAST(DOLocationID AS VARCHAR),
           CAST(payment_type AS VARCHAR),
           CAST(fare_amount + 0.0 AS VARCHAR),
           CAST(extra + 0.0 AS VARCHAR),
           CAST(mta_tax + 0.0 AS VARCHAR),
           CAST(tip_amount + 0.0 AS VARCHAR),
           CAST(tolls_amount + 0.0 AS VARCHAR),
           CAST(improvement_surcharge + 0.0 AS VARCHAR),
           CAST(total_amount + 0.0 AS VARCHAR),
           CAST(congestion_surcharge + 0.0 AS VARCHAR),
           CAST(Airport_fee + 0.0 AS VARCHAR),
           CAST(cbd_congestion_fee + 0.0 AS VARCHAR)]) AS value,
           unnest([
           CAST(VendorID AS DOUBLE),
           NULL,
           NULL,
           CAST(passenger_count AS DOUBLE),
           CASE WHEN NOT isnan(trip_distance) THEN trip_distance END,
           CAST(RatecodeID AS DOUBLE),
           NULL,
           CAST(PULocationID AS DOUBLE),
           CAST(DOLocationID AS DOUBLE),
           CAST(payment_type AS DOUBLE),
           CASE WHEN NOT isnan(fare_amount) THEN fare_amount END,
           CASE WHEN NOT isnan(extra) THEN extra END,
           CASE WHEN NOT isnan(mta_tax) THEN mta_tax END,
           CASE WHEN NOT isnan(tip_amount) THEN tip_amount END,
           CASE WHEN NOT isnan(tolls_amount) THEN tolls_amount END,
           CASE WHEN NOT isnan(improvement_surcharge) THEN improvement_surcharge END,
           CASE WHEN NOT isnan(total_amount) THEN total_amount END,
           CASE WHEN NOT isnan(congestion_surcharge) THEN congestion_surcharge END,
           CASE WHEN NOT isnan(Airport_fee) THEN Airport_fee END,
           CASE WHEN NOT isnan(cbd_congestion_fee) THEN cbd_congestion_fee END]) AS number
    FROM trip_records
), figures AS (
    SELECT n.file_name, n.period, n.column_name, count(c.source_file) AS row_count,
           CASE WHEN count(c.source_file) > 0
                THEN 1 - count(c.value) / count(c.source_file) END AS null_share,
           count(DISTINCT c.value) AS distinct_count, avg(c.number) AS mean_value
    FROM named n LEFT JOIN cells c ON c.source_file = n.file_name AND c.column_name = n.column_name
    GROUP BY n.file_name, n.period, n.column_name
)
SELECT file_name, column_name, row_count, null_share, distinct_count, mean_value,
       lag(null_share) OVER w AS previous_null_share,
       lag(distinct_count) OVER w AS previous_distinct_count,
       lag(mean_value) OVER w AS previous_mean_value
FROM figures
WINDOW w AS (PARTITION BY column_name ORDER BY period)
