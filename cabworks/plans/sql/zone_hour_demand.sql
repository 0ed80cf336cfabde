-- with: silver
SELECT pickup_year_month, pu_location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       count(*) AS trips, sum(valid_revenue) AS total_valid_revenue,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM silver WHERE is_valid_trip
GROUP BY pickup_year_month, pu_location_id, hour(tpep_pickup_datetime)
