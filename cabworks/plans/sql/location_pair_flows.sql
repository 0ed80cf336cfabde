-- with: silver
SELECT pickup_year_month, pu_location_id, do_location_id, count(*) AS trips,
       avg(trip_duration_minutes) AS avg_duration_minutes
FROM silver WHERE is_valid_trip
GROUP BY pickup_year_month, pu_location_id, do_location_id
