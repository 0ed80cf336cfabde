-- with: silver
ind AS (
  SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
         count(*) AS total_trips, sum(valid_revenue) AS total_valid_revenue
  FROM silver WHERE is_valid_trip GROUP BY vendor_id, pickup_year_month
)
SELECT vendor_id, year_month,
       total_trips / sum(total_trips) OVER (PARTITION BY year_month) AS trip_share,
       CASE WHEN sum(total_valid_revenue) OVER (PARTITION BY year_month) <> 0
            THEN total_valid_revenue / sum(total_valid_revenue) OVER (PARTITION BY year_month) END
         AS revenue_share
FROM ind
