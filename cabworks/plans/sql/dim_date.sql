-- with: silver
SELECT CAST(strftime(pickup_date, '%Y%m%d') AS INTEGER) AS date_id, pickup_date AS date_day,
       CAST(year(pickup_date) AS INTEGER) AS year, CAST(month(pickup_date) AS INTEGER) AS month,
       CAST(day(pickup_date) AS INTEGER) AS day, strftime(pickup_date, '%Y-%m') AS year_month,
       dayname(pickup_date) AS day_of_week, isodow(pickup_date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT pickup_date FROM silver WHERE pickup_date IS NOT NULL)
