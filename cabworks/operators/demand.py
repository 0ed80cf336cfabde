"""Fleet and fare analysis on silver: trips under way, fare outliers, demand forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabworks.functions import month_start_literal, next_period
from cabworks.operators.joins import bounded_broadcast
from cabworks.session import checkpoint_root

HOUR_MICROS = 3_600_000_000
ROUTE = ("pu_location_id", "do_location_id")


def wall_micros(ts: str) -> Column:
    """Microseconds of a zoneless time since 1970, without any time zone."""
    since = F.col(ts) - month_start_literal("1970-01")
    day, hour, minute, second = (F.date_part(F.lit(p), since) for p in ("DAY", "HOUR", "MINUTE", "SECOND"))
    whole = ((day.cast("bigint") * 24 + hour) * 60 + minute) * 60_000_000
    return whole + (second * 1_000_000).cast("bigint")


def hour_start(hours: Column) -> Column:
    """The zoneless time that lies so many hours after 1970."""
    return month_start_literal("1970-01") + F.make_dt_interval(F.lit(0), hours.cast("int"))


def _hour_of(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(HOUR_MICROS))) / HOUR_MICROS).cast("bigint")


def concurrent_trips(silver: DataFrame, longest_minutes: int = 360) -> DataFrame:
    """Per clock hour, the most trips under way at one instant and all their minutes.

    Valid trips of at most ``longest_minutes`` count, from the pickup up to but not
    including the drop-off, in every hour they touch. Starts and ends are added up per
    instant inside the scan tasks, so the running total of an hour reads one row for
    each different instant, however many trips there are.
    """
    trips = (silver.where(F.col("is_valid_trip") & (F.col("trip_duration_minutes") <= longest_minutes)
                          & (F.col("tpep_pickup_datetime") < F.col("tpep_dropoff_datetime")))
             .select(wall_micros("tpep_pickup_datetime").alias("start"),
                     wall_micros("tpep_dropoff_datetime").alias("end")))
    begin = F.col("hour") * HOUR_MICROS
    events = (trips.withColumn("hour", F.explode(F.sequence(_hour_of(F.col("start")), _hour_of(F.col("end") - 1))))
              .select("hour", F.explode(F.array(
                  F.struct((F.greatest("start", begin) - begin).alias("at"), F.lit(1).alias("change")),
                  F.struct((F.least("end", begin + HOUR_MICROS) - begin).alias("at"), F.lit(-1).alias("change"))))
                      .alias("e")))
    instants = events.groupBy("hour", "e.at").agg(F.sum("e.change").alias("change"))
    level = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    return (instants.withColumn("level", level).groupBy("hour")
            .agg(F.max("level").alias("peak_trips"),
                 (-F.sum(F.col("at") * F.col("change")) / 60_000_000.0).alias("trip_minutes"))
            .select(hour_start(F.col("hour")).alias("hour_start"), "peak_trips", "trip_minutes"))


def typical_fares(fares: DataFrame) -> DataFrame:
    """Per route the number of fares and twice their exact median, from whole ``cents``.

    Equal fares are counted together first, so a route's window reads one row for each
    different fare and not one for each trip.
    """
    upto = Window.partitionBy(*ROUTE).orderBy("cents")
    counted = (fares.groupBy(*ROUTE, "cents").count()
               .withColumn("upto", F.sum("count").over(upto))
               .withColumn("route_trips", F.sum("count").over(Window.partitionBy(*ROUTE))))
    holds = lambda rank: (F.col("upto") >= rank) & (F.col("upto") - F.col("count") < rank)
    low, high = F.floor((F.col("route_trips") + 1) / 2), F.floor(F.col("route_trips") / 2) + 1
    return counted.groupBy(*ROUTE).agg(
        F.first("route_trips").alias("route_trips"),
        (F.max(F.when(holds(low), F.col("cents"))) + F.max(F.when(holds(high), F.col("cents"))))
        .alias("twice_typical"))


def route_fare_outliers(silver: DataFrame, factor: float = 3) -> DataFrame:
    """Valid trips whose fare is more than ``factor`` times the median of their route.

    Fares are compared in whole cents. Repeated trips count, and stay, each time.
    """
    fare = F.col("fare_amount")
    fares = (silver.where(F.col("is_valid_trip") & (fare > 0) & ~F.isnan(fare))
             .withColumn("fare_amount", F.round(fare, 2))
             .withColumn("cents", F.round(F.col("fare_amount") * 100)))
    checkpoint_root(silver.sparkSession)
    typical = typical_fares(fares).toDF("_from", "_to", "route_trips", "twice_typical").checkpoint()
    same_route = F.col("pu_location_id").eqNullSafe(F.col("_from")) & F.col("do_location_id").eqNullSafe(F.col("_to"))
    return (fares.join(bounded_broadcast(typical), same_route)
            .where(F.col("cents") * 2 > F.col("twice_typical") * factor)
            .select("vendor_id", "tpep_pickup_datetime", *ROUTE, "rate_code_id", "payment_type",
                    "fare_amount", (F.col("twice_typical") / 200).alias("typical_fare"), "route_trips"))


def zone_forecast(silver: DataFrame, recent_weeks: int = 16) -> DataFrame:
    """Pickups of each zone and hour of the latest month, forecast from earlier months.

    The forecast is the zone's mean for that hour of the week over the last
    ``recent_weeks`` weeks before the month, leaving out weeks without any trip. It is
    drawn towards the zone's mean over all hours, as if that had been seen for one more
    week. ``repeated_trips`` is what a plain repeat of the last week before the month
    says, for comparison. Zones without earlier pickups have no rows, and without
    earlier months there are none at all.
    """
    valid = silver.where(F.col("is_valid_trip"))
    days = [r.pickup_date for r in valid.select("pickup_date").distinct().collect()]
    month = f"{max(days):%Y-%m}" if days else "1970-01"
    month_start = dt.date.fromisoformat(f"{month}-01")
    ages = {-((d - month_start).days // 7) for d in days if d < month_start}
    weeks = max(1, len([a for a in ages if a <= recent_weeks]))
    start, end = month_start_literal(month), month_start_literal(next_period(month))
    hour = _hour_of(wall_micros("tpep_pickup_datetime"))
    first, stop = ((F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")) * 24).cast("bigint") for t in (start, end))
    hourly = valid.groupBy("pu_location_id", hour.alias("hour")).agg(F.count(F.lit(1)).alias("trips"))

    weeks_back = F.ceil((first - F.col("hour")) / 168)
    past = (hourly.where(F.col("hour") < first)
            .withColumn("slot", F.pmod(F.col("hour") - first, F.lit(168)))
            .groupBy("pu_location_id", "slot")
            .agg(F.sum(F.when(weeks_back <= recent_weeks, F.col("trips"))).alias("recent"),
                 F.sum(F.when(weeks_back == 1, F.col("trips"))).alias("last_week")))
    zones = past.groupBy("pu_location_id").agg(
        (F.coalesce(F.sum("recent"), F.lit(0)) / (168.0 * weeks)).alias("overall"))
    hours = (zones.withColumn("hour", F.explode(F.sequence(first, stop - 1)))
             .withColumn("slot", F.pmod(F.col("hour") - first, F.lit(168))))
    actual = hourly.where((F.col("hour") >= first) & (F.col("hour") < stop))
    number = lambda c: F.coalesce(F.col(c), F.lit(0))
    return (hours.join(past, ["pu_location_id", "slot"], "left")
            .join(actual, ["pu_location_id", "hour"], "left")
            .select("pu_location_id", hour_start(F.col("hour")).alias("hour_start"),
                    ((number("recent") + F.col("overall")) / (weeks + 1.0)).alias("predicted_trips"),
                    number("trips").alias("actual_trips"), number("last_week").alias("repeated_trips")))


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed squared errors of a forecast and of the plain repeat, in one row."""
    squared = lambda c: F.sum(F.pow(F.col(c) - F.col("actual_trips"), F.lit(2)))
    return forecast.agg(squared("predicted_trips").alias("forecast_error"),
                        squared("repeated_trips").alias("repeat_error"))
