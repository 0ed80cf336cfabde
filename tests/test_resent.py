"""Copies of a trip are counted in its own file and in the files remembered."""

from datetime import datetime, timedelta, timezone

from cabworks.streaming.resent import MEMORY_SCHEMA, count_resent


def test_copies_count_within_the_memory_and_in_landing_order(spark):
    now = datetime(2024, 6, 1, tzinfo=timezone.utc)
    trip = (1, None, None, 4, 5, None, None, float("nan"), 2.5)
    files = [("b", now, 2), ("a", now, 10), ("c", now, 100), ("d", now - timedelta(days=60), 1000),
             ("e", now - timedelta(days=60, seconds=1), 10000), ("f", now + timedelta(days=1), 100000)]
    keys = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id",
            "payment_type", "passenger_count", "trip_distance", "total_amount"]
    order = [part.split()[0] for part in MEMORY_SCHEMA.split(", ")][:len(keys)]
    held = spark.createDataFrame([(*[dict(zip(keys, trip))[c] for c in order], name, at, n, i)
                                  for i, (name, at, n) in enumerate(files)], MEMORY_SCHEMA)
    found = count_resent(held, "b", now, memory_days=60).collect()
    assert [(r.source_file, r.copies, r.earlier_copies) for r in found] == [("b", 2, 1010)]
