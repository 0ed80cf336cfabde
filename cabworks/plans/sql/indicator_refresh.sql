-- with: silver, bronze_silver
combined AS (
  SELECT * FROM bronze_silver WHERE pickup_year_month NOT IN ('2024-08', '2024-11')
  UNION ALL SELECT * FROM silver WHERE pickup_year_month IN ('2024-08', '2024-11')
)
SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
       count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue,
       avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance
FROM combined WHERE is_valid_trip
GROUP BY vendor_id, pickup_year_month
