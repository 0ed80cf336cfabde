-- with: silver
SELECT * FROM (VALUES
  ('dim_date', 'date_id', 0), ('dim_vendor', 'vendor_id', 0),
  ('dim_payment_type', 'payment_type', 0), ('payment_type_reference', 'payment_type', 0),
  ('fct_trips', 'trip_sk', 0), ('fct_trips', 'date_id', 0)) AS t(dataset, column_name, null_rows)
UNION ALL SELECT 'fct_trips', 'vendor_id', count(*) FILTER (WHERE vendor_id IS NULL) FROM silver
UNION ALL SELECT 'fct_trips', 'payment_type_id', 0
