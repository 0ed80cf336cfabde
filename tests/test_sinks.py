"""Period tables: replacement, clearing, reruns and write-time constraints."""

import os
import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cabworks.plans import loading
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.schema import SILVER_COLUMNS
from cabworks.sources.landing import FileNotLanded


def fresh_lake(spark):
    return Lake(spark, tempfile.mkdtemp(prefix="run-"))


def counts(df, col):
    return {r[0]: r[1] for r in df.groupBy(col).count().collect()}


def test_silver_periods_replace_clear_and_keep(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.backfill(lake, d, ["2024-07", "2024-08", "2024-09"])
    before = counts(lake.silver.read(), "pickup_year_month")
    # Rewriting one period with fewer rows shrinks it and leaves the others.
    shrunk = d.silver(["2024-08"]).where(F.col("vendor_id") == 2)
    loading.write_silver(lake, shrunk, ["2024-08"])
    after = counts(lake.silver.read(), "pickup_year_month")
    assert after["2024-07"] == before["2024-07"] and after["2024-09"] == before["2024-09"]
    assert after["2024-08"] == shrunk.count() < before["2024-08"]
    # A listed period without rows is cleared.
    loading.write_silver(lake, d.silver(["2024-08"]).where(F.lit(False)), ["2024-08"])
    assert "2024-08" not in counts(lake.silver.read(), "pickup_year_month")
    # Rerunning the same write changes nothing.
    loading.backfill(lake, d, ["2024-07", "2024-08", "2024-09"])
    again = sorted(map(tuple, lake.silver.read().collect()))
    loading.backfill(lake, d, ["2024-07", "2024-08", "2024-09"])
    assert sorted(map(tuple, lake.silver.read().collect())) == again
    assert counts(lake.silver.read(), "pickup_year_month") == before


@pytest.mark.parametrize("write", ["replace_periods", "overwrite_all", "append"])
def test_periods_are_written_without_sorting(spark, monkeypatch, write):
    """Sorting a task's rows by period would need memory for all of them."""
    key, seen, plain = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda *a, **k: (seen.append(int(spark.conf.get(key))), plain(*a, **k))[1])
    before, table = spark.conf.get(key), fresh_lake(spark).published
    rows = [(None, f"2024-{m:02d}") for m in range(1, 13)] * 2
    getattr(table, write)(spark.createDataFrame(rows, table.schema).coalesce(1))
    assert min(seen) >= 12 and spark.conf.get(key) == before
    assert sorted(r.period for r in table.read().collect()) == sorted(p for _, p in rows)


def test_backfill_counts_match_the_table(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    result = loading.backfill(lake, d)
    silver = lake.silver.read()
    assert result["total"]["total"] == silver.count()
    assert result["total"]["valid"] == silver.where("is_valid_trip").count()
    assert result["total"]["anomalous"] == silver.where("is_anomaly").count()
    assert result["2025-04"]["total"] == 0
    assert silver.columns == SILVER_COLUMNS


def test_bronze_load_replaces_one_period_and_reports_rows(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.seed_bronze(lake, d.tables.bronze_trips)
    start = counts(lake.bronze.read(), "source_year_month")
    n = loading.load_bronze_period(lake, d.landing, "2024-08")
    file_rows = d.tables.trip_records.where(F.col("source_file") == "trips_2024-08.parquet").count()
    assert n == file_rows
    after = counts(lake.bronze.read(), "source_year_month")
    assert after["2024-08"] == file_rows
    assert {k: v for k, v in after.items() if k != "2024-08"} == {
        k: v for k, v in start.items() if k != "2024-08"}
    loading.load_bronze_period(lake, d.landing, "2024-08")
    assert counts(lake.bronze.read(), "source_year_month") == after


def test_bronze_load_fails_for_a_file_not_landed(spark, sf_small):
    d = Deployment(spark, sf_small)
    with pytest.raises(FileNotLanded):
        loading.load_bronze_period(fresh_lake(spark), d.landing, "2030-01")


def test_ingest_skips_held_files_and_second_run_changes_nothing(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loaded = loading.ingest_landed(lake, d.landing)
    assert sorted(loaded) == [f"trips_{p}.parquet" for p in
                              ("2024-11", "2024-12", "2025-01", "2025-02", "2025-03", "2025-04")]
    assert loaded["trips_2025-04.parquet"] == 0
    first = counts(lake.bronze.read(), "source_file")
    again = loading.ingest_landed(lake, d.landing)
    assert set(again) <= {"trips_2025-04.parquet"} and sum(again.values()) == 0
    assert counts(lake.bronze.read(), "source_file") == first


def test_required_column_null_fails_the_write(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.backfill(lake, d, ["2024-07"])
    before = lake.silver.read().count()
    bad = d.silver(["2024-07"]).withColumn("is_anomaly", F.lit(None).cast("boolean"))
    with pytest.raises(Exception):
        loading.write_silver(lake, bad, ["2024-07"])
    assert lake.silver.read().count() == before


def test_incremental_fact_equals_full_rebuild(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.backfill(lake, d)
    dims = loading.build_dimensions(lake, d)
    silver = lake.silver.read()
    loading.load_fact(lake, silver.where(F.col("pickup_year_month") != "2024-08"), dims,
                      full_refresh=True)
    loading.load_fact(lake, silver, dims, period="2024-08")
    incremental = sorted(map(tuple, lake.fact.read().collect()))
    full = fresh_lake(spark)
    loading.load_fact(full, silver, dims, full_refresh=True)
    assert sorted(map(tuple, full.fact.read().collect())) == incremental
    assert len(incremental) == silver.count()
    keys = [r[0] for r in incremental]
    assert len(set(keys)) == len(keys) and None not in keys


def test_named_period_without_rows_is_cleared_in_the_fact(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.backfill(lake, d)
    dims = loading.build_dimensions(lake, d)
    silver = lake.silver.read()
    loading.load_fact(lake, silver, dims, full_refresh=True)
    loading.load_fact(lake, silver.where(F.lit(False)), dims, period="2024-09")
    left = counts(lake.fact.read(), "pickup_year_month")
    assert "2024-09" not in left and "2024-08" in left


def test_checkpoint_folder_comes_from_the_session(spark):
    from cabworks.session import new_workspace
    path = new_workspace(spark, "probe")
    root = spark.sparkContext.getCheckpointDir()
    assert path.startswith(root.rstrip("/")) and not os.path.exists(path.removeprefix("file:"))


def test_period_scoped_dimensions_equal_a_full_rebuild(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = fresh_lake(spark)
    loading.backfill(lake, d)
    dims = loading.build_dimensions(lake, d)
    loading.load_fact(lake, lake.silver.read(), dims, full_refresh=True)
    # Period 2024-08 shrinks to vendor 2 only; 2024-09 is cleared.
    loading.write_silver(lake, d.silver(["2024-08"]).where(F.col("vendor_id") == 2), ["2024-08"])
    loading.write_silver(lake, d.silver(["2024-09"]).where(F.lit(False)), ["2024-09"])
    scoped = loading.build_dimensions(lake, d, ["2024-08", "2024-09"])
    full_lake = fresh_lake(spark)
    full = {name: d.dims(lake.silver.read())[name] for name in ("dim_date", "dim_vendor")}
    for name in ("dim_date", "dim_vendor"):
        assert sorted(map(tuple, scoped[name].collect())) == sorted(map(tuple, full[name].collect()))
    assert full_lake.root != lake.root
