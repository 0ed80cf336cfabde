-- with: silver
SELECT * FROM silver WHERE pickup_year_month = '2024-08'
