-- with: silver
SELECT pickup_year_month, payment_type, count(*) AS trips,
       count(*) FILTER (WHERE is_valid_trip) AS valid_trips, sum(total_amount) AS sum_total_amount
FROM silver
WHERE payment_type IS NULL OR payment_type NOT IN (SELECT payment_type FROM payment_codes)
GROUP BY pickup_year_month, payment_type
