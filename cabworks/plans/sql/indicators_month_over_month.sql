-- with: silver
ind AS (
  SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
         count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue
  FROM silver WHERE is_valid_trip GROUP BY vendor_id, pickup_year_month
)
SELECT c.vendor_id, c.year_month, c.total_trips, p.total_trips AS prev_total_trips,
       c.total_trips - p.total_trips AS trips_change, c.total_valid_revenue,
       p.total_valid_revenue AS prev_total_valid_revenue,
       c.total_valid_revenue - p.total_valid_revenue AS revenue_change
FROM ind c LEFT JOIN ind p
  ON c.vendor_id IS NOT DISTINCT FROM p.vendor_id
 AND p.year_month = CASE WHEN c.year_month % 100 = 1 THEN c.year_month - 89 ELSE c.year_month - 1 END
