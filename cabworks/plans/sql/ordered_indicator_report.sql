-- with: silver
ind AS (
  SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
         count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue,
         avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance
  FROM silver WHERE is_valid_trip GROUP BY vendor_id, pickup_year_month
)
SELECT vendor_id,
       CASE WHEN vendor_id IS NULL THEN NULL WHEN vendor_id = 1 THEN 'Creative Mobile Technologies, LLC'
            WHEN vendor_id = 2 THEN 'Curb Mobility, LLC' WHEN vendor_id = 6 THEN 'Myle Technologies Inc'
            WHEN vendor_id = 7 THEN 'Helix' ELSE 'Unknown vendor' END AS vendor_name,
       year_month, total_trips, total_valid_revenue, avg_ticket, avg_distance
FROM ind ORDER BY vendor_id ASC NULLS LAST, year_month ASC
