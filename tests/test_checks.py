"""Data checks: each one passes on a correct star and fails on a planted fault."""

import tempfile

import pytest
from pyspark.sql import functions as F
from cabworks.plans import loading
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.sources.lookup import LookupKeyError, read_lookup, upsert_lookup


@pytest.fixture(scope="module")
def built(spark, sf_small):
    d = Deployment(spark, sf_small)
    lake = Lake(spark, tempfile.mkdtemp(prefix="run-"))
    loading.backfill(lake, d)
    loading.build_star(lake, d, run_checks=False)
    return d, loading.star_from_lake(lake, d.lookup)


def test_lookup_validation(spark):
    good = spark.createDataFrame([(1, "Card", True), (2, "Cash", True)],
                                 "payment_type int, payment_description string, is_valid_payment boolean")
    assert read_lookup(good)[1] == 2
    repeated = good.unionByName(good.limit(1))
    with pytest.raises(LookupKeyError):
        read_lookup(repeated)
    missing = spark.createDataFrame([(3, None, False)], good.schema)
    with pytest.raises(LookupKeyError):
        read_lookup(good.unionByName(missing))


def test_upsert_takes_the_latest_change_and_keeps_the_rest(spark):
    current = spark.createDataFrame([(1, "Card", True), (2, "Cash", True), (3, "No charge", False)],
                                    "payment_type int, payment_description string, is_valid_payment boolean")
    # A made-up change batch: a repeated row, an older and a newer change of code 2, a new code.
    changes = spark.createDataFrame([
        (2, "Cash ", True, "2025-01-06 09:00:00"), (2, "Cash", False, "2025-02-03 08:30:00"),
        (2, "Cash", False, "2025-02-03 08:30:00"), (9, "Pré-paid", True, "2025-03-01 00:00:00")],
        "payment_type int, payment_description string, is_valid_payment boolean, changed_at string"
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    out = {r.payment_type: (r.payment_description, r.is_valid_payment)
           for r in upsert_lookup(current, changes).collect()}
    assert out == {1: ("Card", True), 2: ("Cash", False), 3: ("No charge", False),
                   9: ("Pré-paid", True)}
    twice = upsert_lookup(upsert_lookup(current, changes), changes)
    assert {r.payment_type: (r.payment_description, r.is_valid_payment)
            for r in twice.collect()} == out
