-- with: silver
versions AS (
  SELECT payment_type, NULL::TIMESTAMPTZ AS changed_at, payment_description, is_valid_payment FROM payment_codes
  UNION ALL
  SELECT DISTINCT payment_type, changed_at::TIMESTAMPTZ, payment_description, is_valid_payment FROM payment_code_changes
), trips AS (
  SELECT row_number() OVER () AS trip, payment_type, tpep_pickup_datetime, total_amount FROM silver WHERE is_valid_trip
), candidates AS (
  SELECT t.trip, t.payment_type, t.total_amount, v.changed_at, v.payment_description, v.is_valid_payment,
         row_number() OVER (PARTITION BY t.trip ORDER BY v.changed_at DESC NULLS LAST) AS place
  FROM trips t LEFT JOIN versions v ON t.payment_type = v.payment_type
    AND (v.changed_at IS NULL OR v.changed_at AT TIME ZONE 'America/New_York' <= t.tpep_pickup_datetime)
), valued AS (
  SELECT payment_type, changed_at, payment_description, is_valid_payment, count(*) AS trips,
         sum(CASE WHEN is_valid_payment THEN total_amount ELSE 0.0 END) AS revenue
  FROM candidates WHERE place = 1 GROUP BY ALL
  UNION ALL
  SELECT payment_type, changed_at, payment_description, is_valid_payment, 0, NULL FROM versions
)
SELECT CAST(payment_type AS BIGINT) AS payment_type, changed_at, payment_description, is_valid_payment,
       CAST(sum(trips) AS BIGINT) AS trips, sum(revenue) AS revenue
FROM valued GROUP BY ALL
