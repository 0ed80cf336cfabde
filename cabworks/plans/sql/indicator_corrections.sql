-- with: silver, bronze_silver
loads AS (
  SELECT source_year_month AS period, max(ingested_at) AS loaded FROM bronze_trips GROUP BY ALL
), outdated AS (
  SELECT l.period FROM (SELECT regexp_extract(file_name, '(\d{4}-\d{2})\.parquet$', 1) AS period, landed_at FROM landed_files) l
  LEFT JOIN loads USING (period) WHERE loaded IS NULL OR landed_at > loaded
), published AS (
  SELECT * EXCLUDE (pickup_date, trip_duration_minutes, is_valid_payment, is_valid_trip, invalid_reason, is_anomaly, anomaly_reason)
  FROM bronze_silver WHERE is_valid_trip
), delivered AS (
  SELECT * EXCLUDE (pickup_date, trip_duration_minutes, is_valid_payment, is_valid_trip, invalid_reason, is_anomaly, anomaly_reason)
  FROM silver WHERE is_valid_trip AND pickup_year_month IN (FROM outdated)
), replaced AS (
  SELECT * FROM published WHERE pickup_year_month IN (FROM outdated)
), afterwards AS (
  SELECT * FROM published WHERE pickup_year_month NOT IN (FROM outdated) UNION ALL FROM delivered
), parts AS (
  SELECT vendor_id, pickup_year_month, count(*) AS before, sum(valid_revenue) AS revenue_before,
         0 AS removed, 0 AS added, 0 AS total, NULL::DOUBLE AS revenue, NULL::DOUBLE AS ticket, NULL::DOUBLE AS distance
  FROM published GROUP BY ALL
  UNION ALL
  SELECT vendor_id, pickup_year_month, 0, NULL, count(*), 0, 0, NULL, NULL, NULL
  FROM (FROM replaced EXCEPT ALL FROM delivered) GROUP BY ALL
  UNION ALL
  SELECT vendor_id, pickup_year_month, 0, NULL, 0, count(*), 0, NULL, NULL, NULL
  FROM (FROM delivered EXCEPT ALL FROM replaced) GROUP BY ALL
  UNION ALL
  SELECT vendor_id, pickup_year_month, 0, NULL, 0, 0, count(*), sum(valid_revenue), avg(total_amount), avg(trip_distance)
  FROM afterwards GROUP BY ALL
)
SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INT) AS year_month,
       CAST(sum(before) AS BIGINT) AS trips_before, CAST(sum(removed) AS BIGINT) AS trips_removed,
       CAST(sum(added) AS BIGINT) AS trips_added, CAST(sum(total) AS BIGINT) AS total_trips,
       max(revenue_before) AS revenue_before, max(revenue) AS total_valid_revenue, max(ticket) AS avg_ticket,
       max(distance) AS avg_distance
FROM parts GROUP BY vendor_id, pickup_year_month
