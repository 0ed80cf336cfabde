"""The physical plans: pushed filters, pruned columns, broadcasts, no Python UDFs."""

import contextlib
import io
import tempfile

from pyspark.sql import functions as F

from cabworks.operators import reports
from cabworks.plans import loading, modelling, reporting
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake


def plan_text(df) -> str:
    buf = io.StringIO()
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        with contextlib.redirect_stdout(buf):
            df.explain(mode="formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return buf.getvalue()


def test_indicators_scan_one_pass_with_pushed_filters(spark, sf_small):
    plan = plan_text(reporting.monthly_indicators(spark, sf_small))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    assert "In(source_file" in pushed and "GreaterThanOrEqual(tpep_pickup_datetime" in pushed
    assert "And(EqualTo(source_file,trips_2024-08.parquet)" in pushed
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    read_schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "store_and_fwd_flag" not in read_schema and "tip_amount" not in read_schema


def test_single_period_reads_its_file_range(spark, sf_small):
    d = Deployment(spark, sf_small)
    plan = plan_text(d.silver(["2024-08"]))
    assert "EqualTo(source_file,trips_2024-08.parquet)" in plan
    assert "LessThan(tpep_pickup_datetime,2024-09-01T00:00)" in plan


def test_period_filter_prunes_silver_partitions(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    loading.backfill(lake, d, ["2024-07", "2024-08"])
    scoped = lake.silver.read().where(F.col("pickup_year_month") == "2024-08")
    plan = plan_text(reports.monthly_indicators(scoped))
    filters = plan.split("PartitionFilters:")[1].split("\n")[0]
    assert "pickup_year_month" in filters and "2024-08" in filters


def test_fact_has_one_shuffle_for_the_key_window(spark, sf_small):
    d = Deployment(spark, sf_small)
    fact = d.fact(d.silver())
    plan = plan_text(fact)
    tree = plan.split("\n\n")[0]
    shuffles = tree.count("+- Exchange (")
    assert shuffles == 1 and "hashpartitioning(pickup_year_month#" in plan
    assert tree.count("BroadcastHashJoin") == 2


def test_fact_scans_the_trips_once(spark, sf_small):
    plan = plan_text(modelling.fact_trips(spark, sf_small))
    final = plan.split("== Initial Plan ==")[0]
    assert sum("trip_records.parquet" in line for line in final.split("\n")) == 1
