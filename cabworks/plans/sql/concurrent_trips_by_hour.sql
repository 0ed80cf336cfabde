-- with: silver
touched AS (
    SELECT unnest(generate_series(date_trunc('hour', tpep_pickup_datetime),
                                  tpep_dropoff_datetime - INTERVAL 1 MICROSECOND,
                                  INTERVAL 1 HOUR)) AS hour_start,
           tpep_pickup_datetime AS began, tpep_dropoff_datetime AS ended
    FROM silver
    WHERE is_valid_trip AND trip_duration_minutes <= 360
      AND tpep_pickup_datetime < tpep_dropoff_datetime
), instants AS (
    SELECT DISTINCT hour_start, greatest(began, hour_start) AS instant FROM touched
), levels AS (
    SELECT i.hour_start, i.instant, count(*) AS trips
    FROM instants i JOIN touched t
      ON t.hour_start = i.hour_start AND t.began <= i.instant AND i.instant < t.ended
    GROUP BY i.hour_start, i.instant
), minutes AS (
    SELECT hour_start, sum(date_diff('microsecond', greatest(began, hour_start),
                                     least(ended, hour_start + INTERVAL 1 HOUR))) / 60000000.0 AS trip_minutes
    FROM touched GROUP BY hour_start
)
SELECT l.hour_start, max(l.trips) AS peak_trips, CAST(any_value(m.trip_minutes) AS DOUBLE) AS trip_minutes
FROM levels l JOIN minutes m ON m.hour_start = l.hour_start
GROUP BY l.hour_start
