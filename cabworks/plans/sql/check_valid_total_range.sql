-- with: silver
SELECT CAST(NULL AS VARCHAR) AS trip_sk, total_amount FROM silver WHERE is_valid_trip AND total_amount < 0
