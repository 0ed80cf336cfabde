"""Occurrence numbers and surrogate keys."""

import datetime as dt

from pyspark.sql import functions as F

from cabworks.operators import clean, star
from cabworks.plans import modelling, sql_statements
from cabworks.schema import TRIP_KEY_COLUMNS
from tests.compare import assert_same_rows, duckdb_rows
from tests.rows import trip, trips_df


def silver_like(spark, rows):
    df = trips_df(spark, rows).withColumn("is_valid_payment", F.lit(True))
    return clean.label_trips(clean.time_columns(df))


def numbered(df, **kw):
    out = star.occurrence_number(df, **kw)
    return out.withColumn("trip_sk", star.surrogate_key())


def rows_of(df):
    return sorted((r.trip_sk, r.dedup_seq, r.tip_amount)
                  for r in df.select("tip_amount", "dedup_seq", "trip_sk").collect())


def test_twins_and_copies_get_distinct_keys(spark):
    rows = [trip(), trip(), trip(tip_amount=3.0), trip(vendor_id=2)]
    out = numbered(silver_like(spark, rows)).collect()
    assert len(out) == 4 and len({r.trip_sk for r in out}) == 4
    group = sorted(r.dedup_seq for r in out if r.vendor_id == 1)
    assert group == [1, 2, 3]
    assert [r.dedup_seq for r in out if r.vendor_id == 2] == [1]


def test_nulls_and_nan_group_together(spark):
    rows = [trip(vendor_id=None, trip_distance=float("nan")),
            trip(vendor_id=None, trip_distance=float("nan"), tip_amount=1.0)]
    out = numbered(silver_like(spark, rows)).collect()
    assert sorted(r.dedup_seq for r in out) == [1, 2]
    assert all(r.trip_sk is not None for r in out)


def test_keys_are_stable_under_repartitioning(spark):
    rows = [trip(tip_amount=float(i % 3), total_amount=12.8 + (i % 5)) for i in range(60)]
    df = silver_like(spark, rows)
    a = rows_of(numbered(df))
    b = rows_of(numbered(df.repartition(7)))
    c = rows_of(numbered(df.repartition(3, "tip_amount")))
    assert a == b == c


def test_skew_safe_plan_numbers_like_the_window(spark):
    rows = ([trip()] * 40 + [trip(tip_amount=5.0)] * 7 + [trip(tip_amount=None)] * 3
            + [trip(vendor_id=7, passenger_count=None)] * 2)
    df = silver_like(spark, rows).repartition(4)
    plain = rows_of(numbered(df, hot_group_rows=None))
    skew_safe = rows_of(numbered(df, hot_group_rows=0))
    assert plain == skew_safe
    assert len({r[0] for r in plain}) == len(rows)


def test_key_changes_with_any_input(spark):
    base = silver_like(spark, [trip()])
    key = numbered(base).first().trip_sk
    for change in ({"total_amount": 12.81}, {"passenger_count": None},
                   {"tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 10, 20, 1)}):
        other = numbered(silver_like(spark, [trip(**change)])).first().trip_sk
        assert other != key


def test_hot_group_split_into_buckets_numbers_each_row_once(spark):
    # One key group of 90 rows: 30 distinct tips, three copies of each, plus a small group.
    rows = [trip(tip_amount=float(i % 30)) for i in range(90)] + [trip(vendor_id=2)] * 2
    df = silver_like(spark, rows)
    out = numbered(df, hot_group_rows=10, bucket_rows=8)
    got = out.collect()
    group = sorted(r.dedup_seq for r in got if r.vendor_id == 1)
    assert group == list(range(1, 91))
    assert sorted(r.dedup_seq for r in got if r.vendor_id == 2) == [1, 2]
    assert len({r.trip_sk for r in got}) == len(rows)
    # Copies of one variant take consecutive numbers.
    by_tip = {}
    for r in got:
        if r.vendor_id == 1:
            by_tip.setdefault(r.tip_amount, []).append(r.dedup_seq)
    assert all(max(v) - min(v) == 2 for v in by_tip.values())
    again = rows_of(numbered(df.repartition(5), hot_group_rows=10, bucket_rows=8))
    assert rows_of(out) == again


def test_hot_groups_are_found_exactly(spark):
    from cabworks.operators.star import hot_groups
    rows = [trip()] * 30 + [trip(vendor_id=None)] * 12 + [trip(vendor_id=2)] * 5
    df = silver_like(spark, rows)
    part = ["pickup_year_month", "vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime",
            "pu_location_id", "do_location_id", "payment_type", "passenger_count",
            "trip_distance", "total_amount"]
    found = {(r.vendor_id, r._rows) for r in hot_groups(df, part, 10).collect()}
    assert found == {(1, 30), (None, 12)}


def test_large_group_is_numbered_like_a_small_one(spark):
    # Many distinct rows of one trip, some repeated, some with a negative zero.
    rows = [trip(tip_amount=float(i % 300), extra=-0.0 if i % 7 == 0 else 0.5) for i in range(900)]
    df = silver_like(spark, rows).repartition(4)
    key = ["tip_amount", "extra", "dedup_seq"]
    plain = star.occurrence_number(df, hot_group_rows=None).select(*key).collect()
    split = star.occurrence_number(df, hot_group_rows=100, bucket_rows=90)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = split.select(*key, F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    show = lambda r: (str(r.tip_amount), str(r.extra), r.dedup_seq)
    assert sorted(map(show, plain)) == sorted(map(show, found))
    assert any(str(r.extra) == "-0.0" for r in found)
    in_task = [sum(r.task == t for r in found) for t in {r.task for r in found}]
    assert max(in_task) < len(rows)


def test_every_silver_row_is_kept_and_numbered_from_one(spark, sf_mid):
    numbered_rows = modelling.occurrence_number(spark, sf_mid)
    silver = sql_statements.statement("silver_backfill")
    assert_same_rows(numbered_rows.drop("dedup_seq").collect(), duckdb_rows(sf_mid, silver)[1])
    key = ", ".join(TRIP_KEY_COLUMNS)
    expected = f"SELECT {key}, row_number() OVER (PARTITION BY {key}) FROM ({silver})"
    assert_same_rows(numbered_rows.select(*TRIP_KEY_COLUMNS, "dedup_seq").collect(),
                     duckdb_rows(sf_mid, expected)[1])
