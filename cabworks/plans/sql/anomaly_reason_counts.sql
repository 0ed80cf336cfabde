-- with: silver
SELECT pickup_year_month, label, count(*) AS trips, count(*) FILTER (WHERE is_valid_trip) AS valid_trips
FROM (SELECT pickup_year_month, is_valid_trip, unnest(string_split(anomaly_reason, ', ')) AS label
      FROM silver WHERE anomaly_reason IS NOT NULL)
GROUP BY pickup_year_month, label
