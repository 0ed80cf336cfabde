"""Trips brought back from other months' files."""

import tempfile

from pyspark.sql import functions as F

from cabworks.operators.strays import mark_resent, stray_trips
from cabworks.plans import loading
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.schema import TRIP_COLUMNS, TRIP_KEY_COLUMNS


def test_strays_come_back_once(spark, sf_mid):
    lake, d = Lake(spark, tempfile.mkdtemp(prefix="run-")), Deployment(spark, sf_mid)
    loading.backfill(lake, d)
    before = [repr(r) for r in lake.silver.read().collect()]
    key = lambda r, columns: repr([r[c] for c in columns])
    known = {key(r, TRIP_KEY_COLUMNS) for r in lake.silver.read().select(*TRIP_KEY_COLUMNS).collect()}

    raw = d.landing.rows.withColumnsRenamed({"VendorID": "vendor_id", "RatecodeID": "rate_code_id", "PULocationID": "pu_location_id",
                                             "DOLocationID": "do_location_id", "Airport_fee": "airport_fee"})
    expected, copies = set(), 0
    for r in raw.where("tpep_pickup_datetime IS NOT NULL").collect():
        month = r.tpep_pickup_datetime.strftime("%Y-%m")
        if month in d.landed_periods and month not in r.source_file:
            if key(r, TRIP_KEY_COLUMNS) in known:
                copies += 1
            else:
                expected.add(key(r, TRIP_COLUMNS))
    found = loading.recover_strays(lake, d)
    rows = found.collect()
    assert len(rows) == len(expected) > 0 and {key(r, TRIP_COLUMNS) for r in rows} == expected
    assert found.where(F.date_format("pickup_date", "yyyy-MM") != F.col("pickup_year_month")).count() == 0
    report = lake.read_whole("silver", "stray_report").groupBy().sum("resent_copies").first()[0]
    assert report == copies > 0
    after = [repr(r) for r in lake.silver.read().collect()]
    assert sorted(after) == sorted(before + [repr(r) for r in rows])
    assert loading.recover_strays(lake, d).count() == 0


def test_silver_is_not_sorted_to_find_copies(spark, sf_small):
    d = Deployment(spark, sf_small)
    marked = mark_resent(stray_trips(d.landing.rows, d.landed_periods), d.silver())
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert any("ShuffledHashJoin" in line and "LeftSemi, BuildRight" in line for line in plan.splitlines())
