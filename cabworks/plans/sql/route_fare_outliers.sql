-- with: silver
fares AS (
    SELECT *, round(round(fare_amount, 2) * 100) AS cents FROM silver
    WHERE is_valid_trip AND fare_amount > 0 AND NOT isnan(fare_amount)
), routes AS (
    SELECT pu_location_id, do_location_id, median(cents) AS typical, count(*) AS route_trips
    FROM fares GROUP BY pu_location_id, do_location_id
)
SELECT f.vendor_id, f.tpep_pickup_datetime, f.pu_location_id, f.do_location_id, f.rate_code_id,
       f.payment_type, f.cents / 100 AS fare_amount, r.typical / 100 AS typical_fare, r.route_trips
FROM fares f JOIN routes r USING (pu_location_id, do_location_id)
WHERE f.cents > 3 * r.typical
