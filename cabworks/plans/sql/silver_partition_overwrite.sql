-- with: silver, bronze_silver
SELECT * FROM bronze_silver WHERE pickup_year_month NOT IN ('2024-08', '2024-11', '2025-04')
UNION ALL
SELECT * FROM silver WHERE pickup_year_month IN ('2024-08', '2024-11')
