"""Validity and anomaly labelling, valid revenue and time columns."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from cabworks.operators import clean, conform
from cabworks.operators.rules import ANOMALY_LABELS, VALIDITY_LABELS
from tests.rows import BASELINE, trip, trips_df

R1, R2, R3, R4, R5 = VALIDITY_LABELS
A1, A2, A3, A4 = ANOMALY_LABELS


def label(spark, valid_payment=True, **changes):
    df = trips_df(spark, [trip(**changes)]).withColumn("is_valid_payment", F.lit(valid_payment))
    return clean.label_trips(clean.time_columns(df)).first()


def test_baseline_is_valid_and_normal(spark):
    r = label(spark)
    assert r.is_valid_trip and r.invalid_reason is None
    assert not r.is_anomaly and r.anomaly_reason is None


@pytest.mark.parametrize("changes, reason", [
    ({"tpep_pickup_datetime": None}, R1),
    ({"tpep_dropoff_datetime": None}, R1),
    ({"tpep_pickup_datetime": dt.datetime(2025, 2, 1, 10, 20),
      "tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 10, 0)}, R2),
    ({"trip_distance": -1.0}, R3),
    ({"total_amount": -5.0}, R4),
    ({"rate_code_id": 99}, R5),
    ({"trip_distance": -1.0, "total_amount": -5.0, "rate_code_id": 99}, f"{R3}, {R4}, {R5}"),
])
def test_validity_rules(spark, changes, reason):
    r = label(spark, **changes)
    assert r.invalid_reason == reason
    assert r.is_valid_trip is False


@pytest.mark.parametrize("changes", [
    {"tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 10, 0)},   # equal times
    {"rate_code_id": None},
    {"trip_distance": None}, {"total_amount": None}, {"passenger_count": None},
    {"total_amount": float("nan")},
    {"trip_distance": 0.0, "fare_amount": 0.0}, {"total_amount": 0.0},
])
def test_boundaries_stay_valid(spark, changes):
    r = label(spark, **changes)
    assert r.is_valid_trip is True and r.invalid_reason is None


def test_equal_times_give_zero_duration(spark):
    r = label(spark, tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 10, 0))
    assert r.trip_duration_minutes == 0.0


@pytest.mark.parametrize("changes, reason", [
    ({"tpep_pickup_datetime": dt.datetime(2025, 2, 1, 0, 0),
      "tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 7, 0)}, A1),
    ({"trip_distance": 150.0}, A2),
    ({"trip_distance": float("nan")}, A2),
    ({"passenger_count": 0}, A3),
    ({"trip_distance": 0.0, "fare_amount": 10.0}, A4),
    ({"trip_distance": 0.0, "fare_amount": float("nan")}, A4),   # NaN orders above every number
])
def test_anomalies_do_not_invalidate(spark, changes, reason):
    r = label(spark, **changes)
    assert r.anomaly_reason == reason and r.is_anomaly
    assert r.is_valid_trip


@pytest.mark.parametrize("changes", [
    {"tpep_pickup_datetime": dt.datetime(2025, 2, 1, 0, 0),
     "tpep_dropoff_datetime": dt.datetime(2025, 2, 1, 6, 0)},
    {"trip_distance": 100.0},
])
def test_exact_thresholds_are_normal(spark, changes):
    assert label(spark, **changes).is_anomaly is False


def test_valid_revenue(spark):
    assert label(spark, total_amount=42.0).valid_revenue == 42.0
    assert label(spark, valid_payment=False, total_amount=42.0).valid_revenue == 0.0
    assert label(spark, valid_payment=None, total_amount=42.0).valid_revenue == 0.0
    assert label(spark, total_amount=None).valid_revenue is None
    r = label(spark, trip_distance=-1.0, total_amount=-5.0, rate_code_id=99)
    assert r.valid_revenue == -5.0


def test_rename_only(spark):
    df = trips_df(spark, [trip()]).withColumnsRenamed(
        {"vendor_id": "VendorID", "rate_code_id": "RatecodeID", "pu_location_id": "PULocationID",
         "do_location_id": "DOLocationID", "airport_fee": "Airport_fee"})
    renamed = conform.rename_columns(df)
    assert {"vendor_id", "rate_code_id", "pu_location_id", "do_location_id",
            "airport_fee"} <= set(renamed.columns)
    assert "VendorID" not in renamed.columns
    assert renamed.columns[:3] == ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime"]
    assert conform.rename_columns(renamed).columns == renamed.columns


def test_date_and_period_columns(spark):
    r = label(spark, tpep_pickup_datetime=dt.datetime(2025, 7, 15, 8, 30),
              tpep_dropoff_datetime=dt.datetime(2025, 7, 15, 8, 50))
    assert r.pickup_year_month == "2025-07" and r.pickup_date == dt.date(2025, 7, 15)


def test_duration_cuts_each_end_to_seconds(spark):
    r = label(spark, tpep_pickup_datetime=dt.datetime(2025, 2, 1, 10, 0, 0, 900000),
              tpep_dropoff_datetime=dt.datetime(2025, 2, 1, 10, 0, 1, 100000))
    assert math.isclose(r.trip_duration_minutes, 1 / 60)


def test_duration_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = label(spark, tpep_pickup_datetime=dt.datetime(2025, 3, 9, 1, 30),
                  tpep_dropoff_datetime=dt.datetime(2025, 3, 9, 3, 30))
        p = label(spark, tpep_pickup_datetime=dt.datetime(2025, 3, 9, 2, 30),
                  tpep_dropoff_datetime=dt.datetime(2025, 3, 9, 2, 40))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r.trip_duration_minutes == 120.0
    assert p.pickup_year_month == "2025-03" and p.pickup_date == dt.date(2025, 3, 9)


def test_conform_fills_casts_and_drops(spark):
    # A made-up delivery: a fee column missing, an extra column, passengers as double.
    df = spark.createDataFrame(
        [(2, dt.datetime(2024, 7, 1, 9), 3.0, "x")],
        "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count double, extra_col string")
    out = conform.conform_schema(df)
    assert out.columns == [f for f in BASELINE]
    row = out.first()
    assert row.vendor_id == 2 and row.passenger_count == 3 and row.cbd_congestion_fee is None
    assert dict(out.dtypes)["passenger_count"] == "bigint"


def test_conform_fails_on_a_value_that_cannot_be_cast(spark):
    df = spark.createDataFrame([("abc",)], "passenger_count string")
    with pytest.raises(Exception):
        conform.conform_schema(df).collect()
