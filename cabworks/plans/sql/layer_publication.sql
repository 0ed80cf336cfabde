-- with: silver
SELECT 'bronze' AS layer, 'yellow_tripdata' AS dataset, 'table' AS kind, count(*) AS row_count FROM trip_records
UNION ALL SELECT 'bronze', 'payment_type_reference', 'table', count(*) FROM payment_codes
UNION ALL SELECT 'silver', 'trips', 'table', count(*) FROM silver
UNION ALL SELECT 'gold', 'stg_trips', 'view', count(*) FROM silver
UNION ALL SELECT 'gold', 'dim_date', 'table', count(DISTINCT pickup_date) FROM silver
UNION ALL SELECT 'gold', 'dim_vendor', 'table', count(DISTINCT vendor_id) FROM silver
UNION ALL SELECT 'gold', 'dim_payment_type', 'table', count(*) + 1 FROM payment_codes
UNION ALL SELECT 'gold', 'fct_trips', 'table', count(*) FROM silver
UNION ALL SELECT 'gold', 'mv_monthly_indicators', 'table',
       count(DISTINCT (coalesce(vendor_id, -999), pickup_year_month)) FROM silver WHERE is_valid_trip
