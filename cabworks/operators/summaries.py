"""Small monthly summaries of trips, and figures of any span of months from merging them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabworks.operators.reports import valid_trips

#: Sketch sizes: routes are within some 2 % and fare ranks within some 0.5 %, nearly always.
ROUTE_BITS, FARE_ITEMS = 14, 1000


def month_summaries(trips: DataFrame) -> DataFrame:
    """Per pickup month with valid trips: their number, a sketch of routes and one of fares.

    A summary has a few kilobytes whatever the number of trips. Fares that are NULL or NaN
    are left out.
    """
    route = F.shiftleft(F.col("pu_location_id").cast("bigint"), 32) + F.col("do_location_id")
    fare = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    return valid_trips(trips).groupBy("pickup_year_month").agg(
        F.count(F.lit(1)).alias("trips"), F.hll_sketch_agg(route, F.lit(ROUTE_BITS)).alias("routes"),
        F.kll_sketch_agg_double(fare, F.lit(FARE_ITEMS)).alias("fares"))


def span_figures(summaries: DataFrame, months: Sequence[str]) -> DataFrame:
    """Trips, routes and fare quantiles of every span between two of the listed months.

    For each first month, summaries are merged one after another, so that a span costs
    one merge and trips aren't read.
    """
    first = F.explode(F.filter(F.array(*[F.lit(m) for m in months]), lambda m: m <= F.col("pickup_year_month")))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = (summaries.where(F.col("pickup_year_month").isin(list(months)))
              .select(first.alias("first_month"), F.col("pickup_year_month").alias("last_month"), "trips", "routes", "fares")
              .select("first_month", "last_month", F.sum("trips").over(so_far).alias("trips"),
                      F.hll_union_agg("routes").over(so_far).alias("routes"),
                      F.kll_merge_agg_double("fares").over(so_far).alias("fares")))
    fare = lambda rank: F.when(F.kll_sketch_get_n_double("fares") > 0, F.kll_sketch_get_quantile_double("fares", F.lit(rank)))
    return merged.select("first_month", "last_month", "trips", F.hll_sketch_estimate("routes").alias("routes"),
                         fare(0.5).alias("fare_p50"), fare(0.9).alias("fare_p90"))
