-- with: silver
per_period AS (
  SELECT l.period AS pickup_year_month,
         count(s.pickup_year_month) AS total_rows,
         count(*) FILTER (WHERE s.is_valid_trip) AS valid_rows,
         count(*) FILTER (WHERE s.is_anomaly) AS anomalous_rows
  FROM landed_periods l LEFT JOIN silver s ON s.pickup_year_month = l.period
  GROUP BY l.period
)
SELECT * FROM per_period
UNION ALL
SELECT NULL, sum(total_rows)::BIGINT, sum(valid_rows)::BIGINT, sum(anomalous_rows)::BIGINT FROM per_period
