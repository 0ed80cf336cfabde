"""Payment codes as they were at any time: versions, and the trips each one values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabworks.operators.joins import bounded_broadcast
from cabworks.operators.rules import valid_revenue

VALUES = ["payment_description", "is_valid_payment"]
VERSION = ["payment_type", "changed_at", *VALUES]


def first_versions(codes: DataFrame) -> DataFrame:
    """The lookup's codes as versions in force from the beginning (``changed_at`` NULL)."""
    return codes.select(F.col("payment_type").cast("bigint").alias("payment_type"),
                        F.lit(None).cast("timestamp").alias("changed_at"), *VALUES)


def add_versions(history: DataFrame, changes: DataFrame) -> DataFrame:
    """The history with each change as a version of its own; changes it holds already add nothing."""
    new = (changes.select(F.col("payment_type").cast("bigint").alias("payment_type"), "changed_at", *VALUES)
           .dropDuplicates(["payment_type", "changed_at"]))
    return history.unionByName(new.join(history, ["payment_type", "changed_at"], "left_anti").select(*VERSION))


def wall_clock(instant: str | Column, zone: str) -> Column:
    """What clocks in ``zone`` showed at an instant, whatever the session's zone is."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def in_force(history: DataFrame, zone: str) -> DataFrame:
    """Versions with the local times between which they hold: from ``since`` until before ``until``.

    Clocks set back can show a later version's start before an earlier one's; the later
    version then wins from its own start on.
    """
    later = Window.partitionBy("payment_type").orderBy(F.col("changed_at").asc_nulls_first()).rowsBetween(
        1, Window.unboundedFollowing)
    return history.withColumn("since", wall_clock("changed_at", zone)).withColumn("until", F.min("since").over(later))


def revenue_by_version(trips: DataFrame, history: DataFrame, zone: str = "America/New_York") -> DataFrame:
    """Trips and valid revenue of every version, each trip valued by the version in force at its pickup.

    Versions without trips are listed with none, and so are codes with trips that no
    version covers (an unlisted or missing code, or a trip before a code's first version).
    The history is small: a trip is compared with its own code's versions only.
    """
    versions = in_force(history, zone).withColumnRenamed("payment_type", "_code")
    pickup = F.col("tpep_pickup_datetime")
    holds = ((F.col("payment_type") == F.col("_code")) & (F.col("since").isNull() | (F.col("since") <= pickup))
             & (F.col("until").isNull() | (pickup < F.col("until"))))
    valued = (trips.select("payment_type", "tpep_pickup_datetime", "total_amount")
              .join(bounded_broadcast(versions), holds, "left")
              .groupBy(*VERSION).agg(F.count(F.lit(1)).alias("trips"), F.sum(valid_revenue()).alias("revenue")))
    listed = history.select(*VERSION, F.lit(0).cast("bigint").alias("trips"), F.lit(None).cast("double").alias("revenue"))
    return valued.unionByName(listed).groupBy(*VERSION).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
