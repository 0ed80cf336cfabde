"""Streaming jobs end where a batch run over the same files ends, across a restart."""

import tempfile

import pytest
from pyspark.sql import functions as F

from cabworks.operators import reports
from cabworks.operators.conform import to_bronze_rows
from cabworks.plans.context import Deployment
from cabworks.schema import BRONZE_COLUMNS, BRONZE_SCHEMA, SILVER_SCHEMA
from cabworks.streaming import jobs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def landed(spark, sf_small):
    """Files land in two waves, newest first, so old months arrive late."""
    d = Deployment(spark, sf_small)
    work = tempfile.mkdtemp(prefix="run-")
    names = sorted((r.file_name for r in d.tables.landed_files.collect()), reverse=True)
    waves = [names[: len(names) // 2], names[len(names) // 2:]]
    return d, work, waves


def land(d, work, names):
    (d.tables.trip_records.where(F.col("source_file").isin(names))
     .write.mode("append").partitionBy("source_file").parquet(f"{work}/landing"))


def test_bronze_ingest_restarts_without_loss_or_duplicates(spark, landed):
    d, work, waves = landed
    out = f"{work}/bronze"
    for wave in waves:
        land(d, f"{work}/b", wave)
        jobs.ingest_bronze_stream(spark, f"{work}/b/landing", out, f"{work}/cp-bronze")
    jobs.ingest_bronze_stream(spark, f"{work}/b/landing", out, f"{work}/cp-bronze")
    got = spark.read.schema(BRONZE_SCHEMA).parquet(out).select(*BRONZE_COLUMNS).drop("ingested_at")
    want = to_bronze_rows(d.tables.trip_records).drop("ingested_at")
    assert_same_rows(got.collect(), want.collect())


def test_small_files_share_a_batch(spark, landed):
    d, work, waves = landed
    land(d, f"{work}/m", waves[0])
    run = jobs.ingest_bronze_stream(spark, f"{work}/m/landing", f"{work}/many", f"{work}/cp-many")
    assert len([p for p in run.recentProgress if p.numInputRows]) == 1


def test_silver_stream_equals_batch_silver(spark, landed):
    d, work, waves = landed
    for wave in waves:
        land(d, f"{work}/s", wave)
        jobs.label_silver_stream(spark, f"{work}/s/landing", d.lookup, f"{work}/silver",
                                 f"{work}/cp-silver")
    got = spark.read.schema(SILVER_SCHEMA).parquet(f"{work}/silver").select(*SILVER_SCHEMA.fieldNames())
    assert_same_rows(got.collect(), d.silver().collect())


def test_indicator_stream_equals_batch_indicators(spark, landed):
    d, work, waves = landed
    for wave in waves:
        land(d, f"{work}/i", wave)
        jobs.maintain_indicators_stream(spark, f"{work}/i/landing", d.lookup, f"{work}/changes",
                                        f"{work}/cp-ind")
    got = jobs.current_indicators(spark, f"{work}/changes")
    want = reports.monthly_indicators(d.silver())
    assert_same_rows(got.select(*want.columns).collect(), want.collect())


def test_state_of_few_keys_takes_few_partitions(spark, landed):
    d, work, waves = landed
    land(d, f"{work}/few", waves[0])
    run = jobs.maintain_indicators_stream(spark, f"{work}/few/landing", d.lookup, f"{work}/few/changes", f"{work}/cp-few")
    assert run.recentProgress[0].stateOperators[0].numShufflePartitions == 4


def test_watermark_drops_late_rows_only(spark, landed):
    d, work, waves = landed
    for wave in waves:
        land(d, f"{work}/h", wave)
        jobs.hourly_valid_counts_stream(spark, f"{work}/h/landing", d.lookup, f"{work}/hourly",
                                        f"{work}/cp-hourly", delay="6 hours")
    got = spark.read.parquet(f"{work}/hourly")
    exact = (d.silver().where("is_valid_trip")
             .groupBy(F.date_trunc("hour", F.col("tpep_pickup_datetime").cast("timestamp")).alias("h"))
             .count())
    joined = got.join(exact, got.pickup_hour.cast("timestamp") == exact.h, "left")
    assert joined.where(F.col("count").isNull()).count() == 0
    assert joined.where(F.col("valid_trips") > F.col("count")).count() == 0
    assert got.agg(F.sum("valid_trips")).first()[0] <= d.silver().where("is_valid_trip").count()


def test_every_hour_of_an_ordered_stream_is_counted(spark, sf_small):
    d, work = Deployment(spark, sf_small), tempfile.mkdtemp(prefix="run-")
    for name in sorted(r.file_name for r in d.tables.landed_files.collect()):
        land(d, work, [name])
        jobs.hourly_valid_counts_stream(spark, f"{work}/landing", d.lookup, f"{work}/hourly", f"{work}/cp")
    got = jobs.hourly_valid_counts(spark, f"{work}/hourly", f"{work}/cp")
    hour = F.date_trunc("hour", F.col("tpep_pickup_datetime").cast("timestamp")).cast("timestamp_ntz")
    exact = d.silver().where("is_valid_trip").groupBy(hour.alias("pickup_hour")).count()
    assert_same_rows(got.select("pickup_hour", "valid_trips").collect(), exact.collect())


def open_files_at_start(spark, monkeypatch, start):
    """Files a task may keep open when the stream starts; with none, it sorts its rows by period."""
    seen = []
    monkeypatch.setattr(jobs, "run_stream", lambda *a: seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
    start(tempfile.mkdtemp(prefix="run-"))
    return [int(n) for n in seen]


def test_silver_stream_writes_without_sorting(spark, landed, monkeypatch):
    start = lambda work: jobs.label_silver_stream(spark, work, landed[0].lookup, f"{work}/silver", f"{work}/cp")
    assert open_files_at_start(spark, monkeypatch, start) == [24]


def test_bronze_stream_writes_without_sorting(spark, landed, monkeypatch):
    start = lambda work: jobs.ingest_bronze_stream(spark, work, f"{work}/bronze", f"{work}/cp")
    assert open_files_at_start(spark, monkeypatch, start) == [24]
