-- with: silver
SELECT CAST(strftime(pickup_date, '%Y%m%d') AS INTEGER) AS date_id, pickup_date AS date_day,
       dayname(pickup_date) AS day_of_week, isodow(pickup_date) IN (6, 7) AS is_weekend,
       count(*) AS trips, count(*) FILTER (WHERE is_valid_trip) AS valid_trips,
       count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
       sum(valid_revenue) FILTER (WHERE is_valid_trip) AS total_valid_revenue
FROM silver GROUP BY pickup_date
