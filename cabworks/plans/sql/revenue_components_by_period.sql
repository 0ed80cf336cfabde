-- with: silver
SELECT vendor_id, CAST(replace(pickup_year_month, '-', '') AS INTEGER) AS year_month,
       count(*) AS trips,
       sum(fare_amount) AS sum_fare_amount, sum(extra) AS sum_extra, sum(mta_tax) AS sum_mta_tax,
       sum(tip_amount) AS sum_tip_amount, sum(tolls_amount) AS sum_tolls_amount,
       sum(improvement_surcharge) AS sum_improvement_surcharge,
       sum(congestion_surcharge) AS sum_congestion_surcharge, sum(airport_fee) AS sum_airport_fee,
       sum(cbd_congestion_fee) AS sum_cbd_congestion_fee, sum(total_amount) AS sum_total_amount,
       count(*) FILTER (WHERE abs(total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0)
           + coalesce(mta_tax, 0) + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
           + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
           + coalesce(airport_fee, 0) + coalesce(cbd_congestion_fee, 0))) > 0.005) AS total_differs_trips
FROM silver WHERE is_valid_trip
GROUP BY vendor_id, pickup_year_month
