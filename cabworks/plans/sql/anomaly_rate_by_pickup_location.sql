-- with: silver
SELECT pu_location_id, count(*) AS trips, count(*) FILTER (WHERE is_anomaly) AS anomalous_trips,
       count(*) FILTER (WHERE is_anomaly) / count(*) AS anomaly_rate
FROM silver GROUP BY pu_location_id
