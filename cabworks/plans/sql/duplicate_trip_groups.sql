-- with: silver
SELECT vendor_id, tpep_pickup_datetime, tpep_dropoff_datetime, pu_location_id, do_location_id,
       payment_type, passenger_count, trip_distance, total_amount, count(*) AS occurrences
FROM silver
GROUP BY ALL HAVING count(*) > 1
