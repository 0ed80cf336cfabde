"""What re-delivered files change, and indicators that follow from the changes alone.

Two deliveries of a file are compared as multisets of trips. The surplus on either side
is what was removed or added; everything else cancels out. Indicators are kept as exact
sums, so trips can be taken out of them again and leave no trace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabworks.functions import period_to_int

#: What each indicator adds up, by the name its sums carry.
SUMMED = {"revenue": "valid_revenue", "ticket": "total_amount", "distance": "trip_distance"}
#: Amounts from this on count as infinite; smaller ones are added exactly to 12 decimals.
TOO_LARGE = 1e14
#: Parts of a sum: finite values, how many values, and how many of them are NaN or infinite.
PARTS = {"sum": T.DecimalType(38, 12), "n": T.LongType(), "nan": T.LongType(), "up": T.LongType(), "down": T.LongType()}
SUM_COLUMNS = [f"{name}_{part}" for name in SUMMED for part in PARTS]


def surplus(before: DataFrame, after: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Distinct rows that one side has more often, with ``change``: copies after minus copies before.

    Rows are compared by ``columns``; NULL equals NULL and NaN equals NaN. Columns in
    ``keep`` follow from those and are carried along, from ``after`` if the row is in both.
    Copies collapse within each task, so repeated rows aren't shuffled.
    """
    tagged = before.select(*columns, *keep, F.lit(-1).alias("_side")).unionByName(
        after.select(*columns, *keep, F.lit(1).alias("_side")))
    counted = tagged.groupBy(*columns).agg(F.sum("_side").alias("change"), *[
        F.max_by(c, "_side").alias(c) for c in keep])
    return counted.where("change != 0")


def exact_sums(trips: DataFrame, by: Sequence[str], weight: Column | None = None) -> DataFrame:
    """Trips and the exact sums behind the indicators; ``weight`` says how often a row counts."""
    weight = F.lit(1) if weight is None else weight
    measures = [F.sum(weight).cast("bigint").alias("trips")]
    for name, column in SUMMED.items():
        value = F.col(column)
        finite = ~F.isnan(value) & (F.abs(value) < TOO_LARGE)
        number = lambda test: F.coalesce(F.sum(F.when(test, weight)), F.lit(0)).cast("bigint")
        amount = F.when(finite, value).cast("decimal(26,12)") * weight.cast("decimal(11,0)")
        measures += [F.coalesce(F.sum(amount), F.lit(0)).cast(PARTS["sum"]).alias(f"{name}_sum"),
                     number(value.isNotNull()).alias(f"{name}_n"), number(F.isnan(value)).alias(f"{name}_nan"),
                     number(~F.isnan(value) & (value >= TOO_LARGE)).alias(f"{name}_up"),
                     number(value <= -TOO_LARGE).alias(f"{name}_down")]
    return trips.groupBy(*by).agg(*measures)


def add_sums(*parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums of several frames of ``exact_sums`` put together."""
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy(*by).agg(F.sum("trips").alias("trips"), *[
        F.sum(c).cast(PARTS[c.rsplit("_", 1)[1]]).alias(c) for c in SUM_COLUMNS])


def _total(name: str) -> Column:
    """A sum as a double, as adding the values up would give it; NULL without values."""
    part = lambda p: F.col(f"{name}_{p}")
    return (F.when(part("n") == 0, F.lit(None).cast("double"))
            .when((part("nan") > 0) | ((part("up") > 0) & (part("down") > 0)), F.lit(float("nan")))
            .when(part("up") > 0, F.lit(float("inf"))).when(part("down") > 0, F.lit(float("-inf")))
            .otherwise(part("sum").cast("double")))


def indicators_of(sums: DataFrame, *more: Column | str) -> DataFrame:
    """The monthly indicators that exact sums per vendor and ``pickup_year_month`` stand for."""
    mean = lambda name: _total(name) / F.nullif(F.col(f"{name}_n"), F.lit(0))
    return sums.select("vendor_id", period_to_int("pickup_year_month").alias("year_month"), F.col("trips").alias("total_trips"),
                       _total("revenue").alias("total_valid_revenue"), mean("ticket").alias("avg_ticket"),
                       mean("distance").alias("avg_distance"), *more)
