-- with: silver
SELECT pickup_year_month, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       isodow(pickup_date) IN (6, 7) AS is_weekend, count(*) AS trips,
       avg(trip_duration_minutes) AS avg_duration_minutes, avg(total_amount) AS avg_ticket
FROM silver WHERE is_valid_trip
GROUP BY pickup_year_month, hour(tpep_pickup_datetime), isodow(pickup_date) IN (6, 7)
