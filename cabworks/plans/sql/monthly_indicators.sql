-- with: silver
SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
       count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue,
       avg(total_amount) AS avg_ticket, avg(trip_distance) AS avg_distance
FROM silver WHERE is_valid_trip
GROUP BY vendor_id, pickup_year_month
