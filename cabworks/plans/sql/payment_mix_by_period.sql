-- with: silver
keyed AS (
  SELECT s.*, coalesce(p.payment_type, -1) AS payment_type_id
  FROM silver s LEFT JOIN payment_codes p ON s.payment_type = p.payment_type
), dim AS (
  SELECT payment_type, payment_description FROM payment_codes UNION ALL SELECT -1, 'Unknown'
)
SELECT pickup_year_month, payment_type_id, d.payment_description, count(*) AS trips,
       count(*) FILTER (WHERE is_valid_trip) AS valid_trips, sum(valid_revenue) AS total_valid_revenue
FROM keyed k LEFT JOIN dim d ON k.payment_type_id = d.payment_type
GROUP BY pickup_year_month, payment_type_id, d.payment_description
