"""Reading a landing folder of delivered monthly files."""

import datetime as dt
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabworks.operators import clean
from cabworks.sources.landing import FileNotLanded, Landing


def write_file(spark, folder, name, ddl, rows):
    table = spark.createDataFrame(rows, ddl).toArrow()
    pq.write_table(table, f"{folder}/{name}")


def test_folder_with_type_drift_and_missing_columns(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Two made-up deliveries: the older lacks a fee column and has passengers as double.
    write_file(spark, folder, "trips_2024-07.parquet",
               "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count double, extra_col string",
               [(1, dt.datetime(2024, 7, 3, 8), 2.0, "x"), (2, dt.datetime(2024, 6, 30, 23), 1.0, "y")])
    write_file(spark, folder, "trips_2025-01.parquet",
               "VendorID int, tpep_pickup_datetime timestamp_ntz, passenger_count bigint, "
               "cbd_congestion_fee double",
               [(2, dt.datetime(2025, 1, 5, 9), 3, 0.75)])
    landing = Landing.from_folder(spark, folder)
    listing = {r.file_name: r.file_bytes for r in landing.listing.collect()}
    assert set(listing) == {"trips_2024-07.parquet", "trips_2025-01.parquet"}
    assert all(v > 0 for v in listing.values())
    rows = sorted((r.source_file, r.vendor_id, r.passenger_count, r.cbd_congestion_fee)
                  for r in landing.rows.collect())
    assert rows == [("trips_2024-07.parquet", 1, 2, None), ("trips_2024-07.parquet", 2, 1, None),
                    ("trips_2025-01.parquet", 2, 3, 0.75)]
    assert landing.landed_periods() == ["2024-07", "2025-01"]
    assert landing.period_rows("2024-07").count() == 2
    with pytest.raises(FileNotLanded):
        landing.period_rows("2024-08")
    # Conformed rows use the conformed names; the period filter drops the June stray.
    kept = clean.period_filter(landing.rows, ["2024-07", "2025-01"])
    assert kept.count() == 2


def test_any_prefix_gives_the_same_rows(spark, sf_small):

    from cabworks.plans.context import Deployment

    deployment = Deployment(spark, sf_small)
    expected = deployment.silver(["2024-07", "2024-09"]).count()
    renamed = lambda df, c: df.withColumn(c, F.replace(c, F.lit("trips_"), F.lit("yellow_tripdata_")))
    deployment.landing.rows = renamed(deployment.landing.rows, "source_file")
    deployment.landing.listing = renamed(deployment.landing.listing, "file_name")
    assert deployment.silver(["2024-07", "2024-09"]).count() == expected > 0
    assert deployment.landing.require_landed("2024-07") == "yellow_tripdata_2024-07.parquet"


def test_backfill_of_a_missing_file_leaves_silver_alone(spark, sf_small):

    from cabworks.plans import loading
    from cabworks.plans.context import Deployment
    from cabworks.plans.lake import Lake

    lake, deployment = Lake(spark, tempfile.mkdtemp(prefix="run-")), Deployment(spark, sf_small)
    loading.backfill(lake, deployment, ["2024-07"])
    before = lake.silver.read().count()
    deployment = Deployment(spark, sf_small)
    deployment.landing.listing = deployment.landing.listing.where(F.col("file_name") != "trips_2024-07.parquet")
    with pytest.raises(FileNotLanded):
        loading.backfill(lake, deployment, ["2024-07", "2024-09"])
    assert lake.silver.read().count() == before > 0
    loading.backfill(lake, deployment, ["2025-04"])  # landed, but without rows
    assert lake.silver.read().count() == before


def test_refresh_fails_before_writing_when_a_file_name_has_no_period(spark, sf_small):
    from cabworks.plans import loading
    from cabworks.plans.context import Deployment
    from cabworks.plans.lake import Lake
    tables = Deployment(spark, sf_small).landing
    unnamed = tables.listing.limit(1).withColumn("file_name", F.lit("trips_latest.parquet"))
    landing = Landing(rows=tables.rows, listing=tables.listing.unionByName(unnamed))
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(ValueError, match="trips_latest"):
        loading.refresh_outdated(lake, Deployment(spark, sf_small, landing))
    assert not lake.bronze.exists()


@pytest.mark.parametrize("step", ["clean_bronze_periods", "build_dimensions", "load_fact", "refresh_indicators", "record_published"])
def test_a_stopped_refresh_is_made_up_for(spark, sf_small, monkeypatch, step):
    from cabworks.operators.reports import monthly_indicators
    from cabworks.plans import loading
    from cabworks.plans.context import Deployment
    from cabworks.plans.lake import Lake
    from tests.compare import assert_same_rows

    wanted = ["trips_2024-07.parquet", "trips_2024-11.parquet", "trips_2025-04.parquet"]  # the last one has no rows
    tables = Deployment(spark, sf_small)
    landing = Landing(rows=tables.landing.rows, listing=tables.landing.listing.where(F.col("file_name").isin(wanted)))
    deployment = Deployment(spark, sf_small, landing)
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(loading, step, stop)
        with pytest.raises(KeyboardInterrupt):
            loading.refresh_outdated(lake, deployment)
    loading.refresh_outdated(lake, deployment)
    expected = monthly_indicators(deployment.silver(["2024-07", "2024-11"])).collect()
    assert_same_rows(lake.indicators.read().collect(), expected)
    assert loading.outdated_files(lake, landing) == loading.unpublished_periods(lake) == []
    assert loading.refresh_outdated(lake, deployment) == {}
