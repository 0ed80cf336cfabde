-- with: silver
SELECT pickup_year_month, vendor_id, count(*) AS trips,
       count(*) FILTER (WHERE is_valid_trip) AS valid_trips,
       count(*) FILTER (WHERE NOT is_valid_trip) AS invalid_trips,
       count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
       count(*) FILTER (WHERE is_valid_trip) / count(*) AS valid_share
FROM silver GROUP BY pickup_year_month, vendor_id
