"""Reports over silver and the star schema of every landed period.

The fact keeps every silver row (its date join drops only NULL dates, which
silver never has), so the reports that need no trip key aggregate silver and
skip the key window. Reports on fact columns other than the key build the
fact lazily; the unused key window is then pruned by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.operators import conform, demand, dependencies, fleet, pairing, profile, reports, star
from cabworks.operators.joins import bounded_broadcast
from cabworks.plans.context import Deployment
from cabworks.schema import TRIP_COLUMNS


def monthly_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, valid revenue, mean ticket and mean distance per vendor and month."""
    return reports.monthly_indicators(Deployment(spark, folder).silver())


def indicator_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The indicators at vendor-month, vendor, month and overall levels."""
    return reports.indicator_rollup(Deployment(spark, folder).silver())


def indicators_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor-month's indicators next to the previous calendar month's."""
    ind = reports.monthly_indicators(Deployment(spark, folder).silver())
    return reports.month_over_month(ind)


def vendor_share_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's share of the month's valid trips and valid revenue."""
    ind = reports.monthly_indicators(Deployment(spark, folder).silver())
    return reports.vendor_share(ind)


def ordered_indicator_report(spark: SparkSession, folder: str) -> DataFrame:
    """Indicators with vendor names, by vendor (NULL last) and month."""
    d = Deployment(spark, folder)
    silver = d.silver()
    return reports.ordered_indicator_report(reports.monthly_indicators(silver),
                                            star.dim_vendor(silver))


def pickup_location_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly indicators per pickup zone."""
    return reports.monthly_indicators(Deployment(spark, folder).silver(), by=("pu_location_id",))


def weekend_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly vendor indicators split into weekday and weekend pickups."""
    return reports.weekend_indicators(Deployment(spark, folder).silver())


def location_pair_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips and mean duration per month and ordered zone pair."""
    return reports.location_pair_flows(Deployment(spark, folder).silver())


def hourly_demand_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trip demand per month, hour of day and weekend flag."""
    return reports.hourly_demand_profile(Deployment(spark, folder).silver())


def unknown_payment_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with payment codes outside the lookup, per month and code."""
    d = Deployment(spark, folder)
    return reports.unknown_payment_trips(d.silver(), d.lookup)


def anomaly_rate_by_pickup_location(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup zones ranked by their share of anomalous trips."""
    return reports.anomaly_rate_by_pickup_location(Deployment(spark, folder).silver())


def ticket_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of ticket and duration per vendor-month."""
    return reports.ticket_duration_quantiles(Deployment(spark, folder).silver())


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct zone pairs of valid trips per month."""
    return reports.approx_distinct_routes(Deployment(spark, folder).silver())


def quality_summary_by_period_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """All, valid, invalid and anomalous trips and the valid share per month and vendor."""
    return reports.quality_summary(Deployment(spark, folder).silver())


def invalid_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per month and validity label."""
    return reports.reason_counts(Deployment(spark, folder).silver(), "invalid_reason", False)


def anomaly_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips (and valid trips) per month and anomaly label."""
    return reports.reason_counts(Deployment(spark, folder).silver(), "anomaly_reason", True)


def stray_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file, the rows that never reach silver, by pickup month."""
    return reports.stray_rows(Deployment(spark, folder).landing.rows)


def duplicate_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of silver trips repeating the nine key fields, with their size."""
    return reports.duplicate_trip_groups(Deployment(spark, folder).silver())


def payment_mix_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and valid revenue per month and payment key, unknown member included."""
    d = Deployment(spark, folder)
    silver = d.silver()
    return reports.payment_mix(d.fact(silver, hot_group_rows=None), star.dim_payment_type(d.lookup))


def daily_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup day with the date dimension's attributes."""
    return reports.daily_trip_summary(Deployment(spark, folder).silver())


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Total, valid and anomalous silver rows per landed period and in sum."""
    d = Deployment(spark, folder)
    return reports.run_counters(d.silver(), d.landed_periods)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each input table."""
    d = Deployment(spark, folder)
    return reports.table_counts({n: d.tables.table(n) for n in
                                 ("trip_records", "bronze_trips", "payment_codes",
                                  "payment_code_changes", "landed_files")})


def landed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: delivered and bronze rows, last load, re-delivery."""
    d = Deployment(spark, folder)
    return reports.landed_file_status(d.tables.landed_files, d.landing.rows, d.tables.bronze_trips)


def revenue_components_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Fee sums of valid trips per vendor and month, and totals that differ from their parts."""
    return reports.revenue_components(Deployment(spark, folder).silver())


def _of_shared_files(rows: DataFrame, other: DataFrame) -> DataFrame:
    """Rows of files that both frames have."""
    shared = other.select(F.col("source_file").alias("_f")).distinct()
    return rows.join(bounded_broadcast(shared), F.col("source_file") == F.col("_f"), "left_semi")


def redelivered_file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """For every landed file bronze holds, the rows a reload would add and remove."""
    d = Deployment(spark, folder)
    delivered = conform.conform_schema(d.landing.rows, keep=("source_file",))
    bronze = d.tables.bronze_trips
    return reports.redelivery_changes(_of_shared_files(delivered, bronze), bronze, TRIP_COLUMNS)


def corrected_trip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Trips a re-delivered file dropped, each with the one that replaced it and what changed."""
    d = Deployment(spark, folder)
    delivered = conform.conform_schema(d.landing.rows, keep=("source_file",))
    bronze = d.tables.bronze_trips
    return pairing.corrected_pairs(_of_shared_files(bronze, delivered), _of_shared_files(delivered, bronze), TRIP_COLUMNS)


def zone_cab_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and hour, pickups that found no waiting cab and drop-offs whose cab nobody took."""
    return fleet.cab_balance(Deployment(spark, folder).silver())


def zone_cab_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's share of cabs in the long run."""
    return fleet.cab_drift(Deployment(spark, folder).silver())


def zone_demand_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days on which each zone's daily pickups kept one level."""
    return fleet.demand_breaks(Deployment(spark, folder).silver())


def zone_hour_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips, valid revenue and mean duration per month, pickup zone and hour of day."""
    return reports.zone_hour_demand(Deployment(spark, folder).silver())


def concurrent_trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per clock hour, the most valid trips under way at once and their minutes."""
    return demand.concurrent_trips(Deployment(spark, folder).silver())


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips that cost over three times the median fare of their route."""
    return demand.route_fare_outliers(Deployment(spark, folder).silver())


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly pickups per zone in the latest month, forecast from the months before."""
    return demand.zone_forecast(Deployment(spark, folder).silver()).drop("repeated_trips")


def trip_column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns identify a delivered trip, and which follow from others."""
    trips = Deployment(spark, folder).landing.rows.drop("source_file")
    return dependencies.column_dependencies(trips, trips.columns)


def delivery_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of each landed file next to the delivery before it."""
    d = Deployment(spark, folder)
    return profile.delivery_profile(d.landing.rows, d.landing.listing)
