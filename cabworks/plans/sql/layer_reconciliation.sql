-- with: silver
SELECT 'bronze' AS layer, regexp_extract(source_file, '(\d{4}-\d{2})\.parquet$', 1) AS period,
       count(*) AS row_count
FROM trip_records GROUP BY 2
UNION ALL SELECT 'silver', pickup_year_month, count(*) FROM silver GROUP BY 2
UNION ALL SELECT 'fact', pickup_year_month, count(*) FROM silver GROUP BY 2
