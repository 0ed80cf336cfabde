-- with: silver
v AS (SELECT *, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS ym FROM silver WHERE is_valid_trip)
SELECT 'vendor_month' AS level, vendor_id, ym AS year_month, count(*) AS total_trips,
       sum(valid_revenue) AS total_valid_revenue, avg(total_amount) AS avg_ticket,
       avg(trip_distance) AS avg_distance FROM v GROUP BY vendor_id, ym
UNION ALL
SELECT 'vendor', vendor_id, NULL, count(*), sum(valid_revenue), avg(total_amount), avg(trip_distance)
FROM v GROUP BY vendor_id
UNION ALL
SELECT 'month', NULL, ym, count(*), sum(valid_revenue), avg(total_amount), avg(trip_distance)
FROM v GROUP BY ym
UNION ALL
SELECT 'all', NULL, NULL, count(*), sum(valid_revenue), avg(total_amount), avg(trip_distance) FROM v
