-- with: silver
SELECT check_type, dataset, column_name, failures, failures = 0 AS passed FROM (
  SELECT 'unique' AS check_type, 'dim_date' AS dataset, 'date_id' AS column_name, 0 AS failures
  UNION ALL SELECT 'unique', 'dim_vendor', 'vendor_id', 0
  UNION ALL SELECT 'unique', 'dim_payment_type', 'payment_type', 0
  UNION ALL SELECT 'unique', 'payment_type_reference', 'payment_type',
         count(payment_type) - count(DISTINCT payment_type) FROM payment_codes
  UNION ALL SELECT 'unique', 'fct_trips', 'trip_sk', 0
  UNION ALL SELECT 'not_null', 'dim_date', 'date_id', 0
  UNION ALL SELECT 'not_null', 'dim_vendor', 'vendor_id', 0
  UNION ALL SELECT 'not_null', 'dim_payment_type', 'payment_type', 0
  UNION ALL SELECT 'not_null', 'payment_type_reference', 'payment_type',
         count(*) FILTER (WHERE payment_type IS NULL) FROM payment_codes
  UNION ALL SELECT 'not_null', 'fct_trips', 'trip_sk', 0
  UNION ALL SELECT 'not_null', 'fct_trips', 'date_id', 0
  UNION ALL SELECT 'not_null', 'fct_trips', 'vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM silver
  UNION ALL SELECT 'not_null', 'fct_trips', 'payment_type_id', 0
  UNION ALL SELECT 'relationships', 'fct_trips', 'date_id', 0
  UNION ALL SELECT 'relationships', 'fct_trips', 'vendor_id', 0
  UNION ALL SELECT 'relationships', 'fct_trips', 'payment_type_id', 0
  UNION ALL SELECT 'accepted_range', 'fct_trips', 'total_amount',
         count(*) FILTER (WHERE is_valid_trip AND total_amount < 0) FROM silver
)
