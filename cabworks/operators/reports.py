"""Published indicators and the reports built on silver and the fact.

Every report is a ``groupBy`` with partial (map-side) aggregation, so a hot
vendor or zone is combined inside each task before the shuffle and the
shuffle carries one row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabworks.functions import (date_key, day_name, file_period, is_weekend, period_label,
                                period_number, period_to_int)
from cabworks.operators.joins import bounded_broadcast
from cabworks.schema import TRIP_KEY_COLUMNS


def indicator_measures() -> list[Column]:
    """Trips, valid revenue, mean charged total and mean distance.

    Averages skip NULLs; a NaN distance makes the mean NaN. Nothing is rounded.
    """
    return [
        F.count(F.lit(1)).alias("total_trips"),
        F.sum("valid_revenue").alias("total_valid_revenue"),
        F.avg("total_amount").alias("avg_ticket"),
        F.avg("trip_distance").alias("avg_distance"),
    ]


def valid_trips(df: DataFrame) -> DataFrame:
    return df.where(F.col("is_valid_trip"))


def monthly_indicators(trips: DataFrame, by: Sequence[str] = ("vendor_id",)) -> DataFrame:
    """Indicators of valid trips per group and pickup month (``yyyymm`` int).

    ``trips`` is the fact or silver: the fact keeps every silver row, so both
    give the same numbers. A NULL group value forms its own group.
    """
    return (valid_trips(trips)
            .groupBy(*by, period_to_int("pickup_year_month").alias("year_month"))
            .agg(*indicator_measures()))


def indicator_rollup(trips: DataFrame) -> DataFrame:
    """Indicators at vendor-month, vendor, month and overall levels.

    ``rollup`` would merge a NULL vendor into the subtotal rows, so the
    grouping id names the level and a NULL vendor stays its own group.
    """
    by_cube = (valid_trips(trips)
               .withColumn("year_month", period_to_int("pickup_year_month"))
               .cube("vendor_id", "year_month")
               .agg(*indicator_measures(), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "vendor_month").when(F.col("_gid") == 1, "vendor")
              .when(F.col("_gid") == 2, "month").otherwise("all"))
    return by_cube.select(level.alias("level"), "vendor_id", "year_month", "total_trips",
                          "total_valid_revenue", "avg_ticket", "avg_distance")


def month_over_month(indicators: DataFrame) -> DataFrame:
    """Each vendor-month next to the same vendor's previous calendar month.

    A NULL vendor matches a NULL vendor; a missing month is not bridged.
    """
    ym = F.col("year_month")
    prev_month = F.when(ym % 100 == 1, ym - 89).otherwise(ym - 1)
    prev = indicators.select(
        F.col("vendor_id").alias("_pv"), F.col("year_month").alias("_pym"),
        F.col("total_trips").alias("prev_total_trips"),
        F.col("total_valid_revenue").alias("prev_total_valid_revenue"))
    cur = indicators.withColumn("_want", prev_month)
    joined = cur.join(prev, F.col("vendor_id").eqNullSafe(F.col("_pv"))
                      & (F.col("_want") == F.col("_pym")), "left")
    return joined.select(
        "vendor_id", "year_month", "total_trips", "prev_total_trips",
        (F.col("total_trips") - F.col("prev_total_trips")).alias("trips_change"),
        "total_valid_revenue", "prev_total_valid_revenue",
        (F.col("total_valid_revenue") - F.col("prev_total_valid_revenue")).alias("revenue_change"))


def vendor_share(indicators: DataFrame) -> DataFrame:
    """Each vendor's share of its month's valid trips and valid revenue."""
    month = Window.partitionBy("year_month")
    revenue_total = F.sum("total_valid_revenue").over(month)
    return indicators.select(
        "vendor_id", "year_month",
        (F.col("total_trips") / F.sum("total_trips").over(month)).alias("trip_share"),
        F.when(revenue_total != 0, F.col("total_valid_revenue") / revenue_total).alias("revenue_share"))


def ordered_indicator_report(indicators: DataFrame, vendors: DataFrame) -> DataFrame:
    """Indicators with vendor names, ordered by vendor (NULL last) then month."""
    named = indicators.join(vendors, "vendor_id", "left")
    return (named.select("vendor_id", "vendor_name", "year_month", "total_trips",
                         "total_valid_revenue", "avg_ticket", "avg_distance")
                 .orderBy(F.col("vendor_id").asc_nulls_last(), F.col("year_month").asc()))


def weekend_indicators(trips: DataFrame) -> DataFrame:
    """Indicators per vendor and month, split into weekday and weekend pickups."""
    flagged = trips.withColumn("is_weekend", is_weekend("pickup_date"))
    return (valid_trips(flagged)
            .groupBy("vendor_id", period_to_int("pickup_year_month").alias("year_month"), "is_weekend")
            .agg(*indicator_measures()))


def location_pair_flows(silver: DataFrame) -> DataFrame:
    """Valid trips and mean duration per month and ordered zone pair."""
    return (valid_trips(silver)
            .groupBy("pickup_year_month", "pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes")))


def hourly_demand_profile(silver: DataFrame) -> DataFrame:
    """Valid trips per month, hour of day and weekend flag."""
    return (valid_trips(silver)
            .groupBy("pickup_year_month",
                     F.hour("tpep_pickup_datetime").alias("pickup_hour"),
                     is_weekend("pickup_date").alias("is_weekend"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
                 F.avg("total_amount").alias("avg_ticket")))


def unknown_payment_trips(silver: DataFrame, lookup: DataFrame) -> DataFrame:
    """Trips whose payment code is NULL or outside the lookup, per month and code."""
    codes = lookup.select(F.col("payment_type").cast("bigint").alias("_code"))
    unknown = silver.join(bounded_broadcast(codes), F.col("payment_type") == F.col("_code"), "left_anti")
    return (unknown.groupBy("pickup_year_month", "payment_type")
                   .agg(F.count(F.lit(1)).alias("trips"),
                        F.count_if(F.col("is_valid_trip")).alias("valid_trips"),
                        F.sum("total_amount").alias("sum_total_amount")))


def anomaly_rate_by_pickup_location(silver: DataFrame) -> DataFrame:
    """Share of each pickup zone's trips flagged anomalous, highest first."""
    return (silver.groupBy("pu_location_id")
                  .agg(F.count(F.lit(1)).alias("trips"),
                       F.count_if(F.col("is_anomaly")).alias("anomalous_trips"))
                  .withColumn("anomaly_rate", F.col("anomalous_trips") / F.col("trips"))
                  .orderBy(F.col("anomaly_rate").desc(), F.col("pu_location_id").asc_nulls_last()))


def ticket_duration_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of charged total and duration per vendor-month.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a hot vendor never gathers its values in one place. Each
    result is an actual value whose rank is within 1/accuracy of the target.
    NaN and NULL values are left out; a group without values gives NULL.
    """
    def clean(c: str) -> Column:
        return F.when(~F.isnan(F.col(c)), F.col(c))

    q = F.array(F.lit(0.5), F.lit(0.9))
    agg = (valid_trips(silver)
           .groupBy("vendor_id", period_to_int("pickup_year_month").alias("year_month"))
           .agg(F.percentile_approx(clean("total_amount"), q, accuracy).alias("_t"),
                F.percentile_approx(clean("trip_duration_minutes"), q, accuracy).alias("_d")))
    return agg.select("vendor_id", "year_month",
                      F.col("_t")[0].alias("ticket_p50"), F.col("_t")[1].alias("ticket_p90"),
                      F.col("_d")[0].alias("duration_p50"), F.col("_d")[1].alias("duration_p90"))


def approx_distinct_routes(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordered zone pairs of valid trips per month (HyperLogLog++)."""
    return (valid_trips(silver)
            .groupBy("pickup_year_month")
            .agg(F.approx_count_distinct(F.struct("pu_location_id", "do_location_id"), rsd)
                  .alias("routes")))


def quality_summary(silver: DataFrame) -> DataFrame:
    """All, valid, invalid and anomalous rows and the valid share per month and vendor."""
    return (silver.groupBy("pickup_year_month", "vendor_id")
                  .agg(F.count(F.lit(1)).alias("trips"),
                       F.count_if(F.col("is_valid_trip")).alias("valid_trips"),
                       F.count_if(~F.col("is_valid_trip")).alias("invalid_trips"),
                       F.count_if(F.col("is_anomaly")).alias("anomalous_trips"))
                  .withColumn("valid_share", F.col("valid_trips") / F.col("trips")))


def reason_counts(silver: DataFrame, reason_col: str, with_valid: bool, sep: str = ", ") -> DataFrame:
    """Trips per month and label, splitting the joined reasons."""
    labelled = (silver.where(F.col(reason_col).isNotNull())
                .select("pickup_year_month", "is_valid_trip",
                        F.explode(F.split(F.col(reason_col), sep, -1)).alias("label")))
    measures = [F.count(F.lit(1)).alias("trips")]
    if with_valid:
        measures.append(F.count_if(F.col("is_valid_trip")).alias("valid_trips"))
    return labelled.groupBy("pickup_year_month", "label").agg(*measures)


def stray_rows(raw: DataFrame, file_col: str = "source_file",
               pickup: str = "tpep_pickup_datetime") -> DataFrame:
    """Rows that never reach silver: NULL pickup or pickup outside the file's month."""
    pickup_period = F.when(F.col(pickup).isNotNull(), period_label(pickup))
    fp = file_period(file_col)
    stray = F.col(pickup).isNull() | (period_number(pickup) != period_to_int(fp)) | fp.isNull()
    return (raw.where(stray)
               .groupBy(F.col(file_col).alias("source_file"), pickup_period.alias("pickup_period"))
               .agg(F.count(F.lit(1)).alias("rows")))


def duplicate_trip_groups(silver: DataFrame, key_cols: Sequence[str] = TRIP_KEY_COLUMNS) -> DataFrame:
    """Groups of trips equal in the nine key fields that hold more than one row."""
    return (silver.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("occurrences"))
                  .where(F.col("occurrences") > 1))


def payment_mix(fact: DataFrame, payments: DataFrame) -> DataFrame:
    """Trips and valid revenue per month and payment key, with descriptions."""
    agg = (fact.groupBy("pickup_year_month", "payment_type_id")
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.count_if(F.col("is_valid_trip")).alias("valid_trips"),
                    F.sum("valid_revenue").alias("total_valid_revenue")))
    names = bounded_broadcast(payments.select(F.col("payment_type").alias("payment_type_id"),
                                              "payment_description"))
    return (agg.join(names, "payment_type_id", "left")
               .select("pickup_year_month", "payment_type_id", "payment_description",
                       "trips", "valid_trips", "total_valid_revenue"))


def daily_trip_summary(silver: DataFrame) -> DataFrame:
    """Trips per pickup day with the day's calendar attributes, from one scan."""
    day = F.col("pickup_date")
    agg = (silver.where(day.isNotNull()).groupBy(day)
                 .agg(F.count(F.lit(1)).alias("trips"),
                      F.count_if(F.col("is_valid_trip")).alias("valid_trips"),
                      F.count_if(F.col("is_anomaly")).alias("anomalous_trips"),
                      F.sum(F.when(F.col("is_valid_trip"), F.col("valid_revenue")))
                       .alias("total_valid_revenue")))
    return agg.select(date_key(day).alias("date_id"), day.alias("date_day"),
                      day_name(day).alias("day_of_week"), is_weekend(day).alias("is_weekend"),
                      "trips", "valid_trips", "anomalous_trips", "total_valid_revenue")


def run_counters(silver: DataFrame, periods: Sequence[str]) -> DataFrame:
    """Total, valid and anomalous rows per listed period, zeros included, plus a total row."""
    spark = silver.sparkSession
    listed = spark.createDataFrame([(p,) for p in periods], "pickup_year_month string")
    counts = (silver.where(F.col("pickup_year_month").isin(list(periods)))
                    .groupBy("pickup_year_month")
                    .agg(F.count(F.lit(1)).alias("total_rows"),
                         F.count_if(F.col("is_valid_trip")).alias("valid_rows"),
                         F.count_if(F.col("is_anomaly")).alias("anomalous_rows")))
    per_period = (listed.join(counts, "pickup_year_month", "left")
                  .select("pickup_year_month",
                          *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                            for c in ("total_rows", "valid_rows", "anomalous_rows")]))
    total = per_period.agg(*[F.sum(c).cast("bigint").alias(c)
                             for c in ("total_rows", "valid_rows", "anomalous_rows")])
    return per_period.unionByName(
        total.select(F.lit(None).cast("string").alias("pickup_year_month"), "*"))


def layer_counts(layers: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows per period of each layer, tagged with the layer name."""
    parts = [df.groupBy(F.col(period_col).alias("period"))
               .agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("layer"), "period", "row_count")
             for name, (df, period_col) in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
               .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def landed_file_status(listing: DataFrame, raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per landed file: delivered rows, bronze rows, last load and re-delivery."""
    delivered = raw.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("file_rows"))
    loaded = bronze.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.max("ingested_at").alias("last_ingested_at"))
    joined = (listing.select("file_name", "landed_at")
              .join(delivered, "file_name", "left").join(loaded, "file_name", "left"))
    return joined.select(
        "file_name", "landed_at",
        F.coalesce("file_rows", F.lit(0)).cast("bigint").alias("file_rows"),
        F.coalesce("bronze_rows", F.lit(0)).cast("bigint").alias("bronze_rows"),
        "last_ingested_at",
        F.coalesce(F.col("landed_at") > F.col("last_ingested_at"), F.lit(False)).alias("redelivered"))


#: Fee columns whose sum a charged total is compared with, in table order.
FEE_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
               "improvement_surcharge", "congestion_surcharge", "airport_fee", "cbd_congestion_fee"]


def revenue_components(silver: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Fee sums of valid trips per vendor and month, and totals that differ from their parts.

    A part that is NULL counts as zero in the comparison; a total differs
    when it is more than ``tolerance`` away from the sum of its parts.
    """
    parts = None
    for c in FEE_COLUMNS:
        p = F.coalesce(F.col(c), F.lit(0.0))
        parts = p if parts is None else parts + p
    differs = F.abs(F.col("total_amount") - parts) > tolerance
    return (valid_trips(silver)
            .groupBy("vendor_id", period_to_int("pickup_year_month").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 *[F.sum(c).alias(f"sum_{c}") for c in FEE_COLUMNS],
                 F.sum("total_amount").alias("sum_total_amount"),
                 F.count_if(differs).alias("total_differs_trips")))


def redelivery_changes(delivered: DataFrame, loaded: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per file, rows a delivery adds to or removes from what bronze holds.

    Both sides are compared as multisets of ``columns`` (NULL equals NULL,
    NaN equals NaN). Each distinct row is counted on both sides by one
    aggregate (copies collapse map-side, so repeated rows cost nothing
    extra), then the per-file differences are summed.
    """
    tagged = (delivered.select("source_file", *columns, F.lit(1).alias("_d"), F.lit(0).alias("_b"))
              .unionByName(loaded.select("source_file", *columns, F.lit(0).alias("_d"),
                                         F.lit(1).alias("_b"))))
    per_row = tagged.groupBy("source_file", *columns).agg(F.sum("_d").alias("d"),
                                                          F.sum("_b").alias("b"))
    return (per_row.groupBy(F.col("source_file").alias("file_name"))
                   .agg(F.sum("d").cast("bigint").alias("delivered_rows"),
                        F.sum("b").cast("bigint").alias("bronze_rows"),
                        F.sum(F.greatest(F.col("d") - F.col("b"), F.lit(0))).cast("bigint").alias("added_rows"),
                        F.sum(F.greatest(F.col("b") - F.col("d"), F.lit(0))).cast("bigint").alias("removed_rows"),
                        F.sum(F.least("d", "b")).cast("bigint").alias("unchanged_rows")))


def zone_hour_demand(silver: DataFrame) -> DataFrame:
    """Valid trips, valid revenue and mean duration per month, pickup zone and hour."""
    return (valid_trips(silver)
            .groupBy("pickup_year_month", "pu_location_id",
                     F.hour("tpep_pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.sum("valid_revenue").alias("total_valid_revenue"),
                 F.avg("trip_duration_minutes").alias("avg_duration_minutes")))
