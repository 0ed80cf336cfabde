"""Trips that cleaning drops because they came in another month's file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.functions import file_period, period_label
from cabworks.operators.conform import conform_schema
from cabworks.schema import TRIP_KEY_COLUMNS


def stray_trips(raw: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Conformed rows with a pickup outside their file's month but in another landed one."""
    month = period_label("tpep_pickup_datetime")
    return conform_schema(raw.where(month.isin(list(periods)) & (month != file_period("source_file"))), keep=("source_file",))


def mark_resent(strays: DataFrame, silver: DataFrame) -> DataFrame:
    """Adds ``resent``: whether silver has a trip equal in the nine key fields (NULL equals NULL, NaN equals NaN)."""
    known = silver.select(*[F.col(c).alias(f"_{c}") for c in TRIP_KEY_COLUMNS], F.lit(True).alias("_known"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TRIP_KEY_COLUMNS])
    wanted = strays.select(*TRIP_KEY_COLUMNS).distinct()
    # Few trips are strays, so silver is reduced to their keys before anything is repeated.
    # Only those keys are held in memory; silver streams past them without being sorted.
    held = known.join(wanted.hint("shuffle_hash"), same, "left_semi").distinct()
    return strays.join(held, same, "left").withColumn("resent", F.col("_known").isNotNull()).select(*strays.columns, "resent")
