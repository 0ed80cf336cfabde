"""Raw-row jobs: scan, rename, conform, stamp, filter, enrich and label.

These read the landed trip rows as delivered (provider column names) and
show one cleaning step each; silver chains them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.operators import clean, conform, rules
from cabworks.plans.context import DEFAULT_PERIOD, Deployment


def period_scan(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Every raw row of the period's landed file; fails if the file has not landed."""
    return Deployment(spark, folder).landing.period_rows(period)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the five provider names conformed; nothing else changes."""
    return conform.rename_columns(Deployment(spark, folder).landing.rows)


def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows as exactly the 20 bronze trip columns, in bronze types."""
    return conform.conform_schema(Deployment(spark, folder).landing.rows)


def lineage_stamps(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Conformed rows of one file with file name, requested period and load instant."""
    rows = Deployment(spark, folder).landing.period_rows(period)
    return conform.to_bronze_rows(rows, period)


def period_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose pickup falls in the month of the file they came in."""
    return clean.period_filter(Deployment(spark, folder).landing.rows)


def time_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with pickup date, pickup period and duration in minutes."""
    return clean.time_columns(Deployment(spark, folder).landing.rows)


def _with_rate_code(df: DataFrame) -> DataFrame:
    return df.withColumn("rate_code_id", F.col("RatecodeID"))


def validity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the validity labels that fire and the validity flag."""
    rows = Deployment(spark, folder).landing.rows
    labelled = rules.add_validity(_with_rate_code(rows))
    return labelled.select(*rows.columns, "is_valid_trip", "invalid_reason")


def anomaly_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with duration, the anomaly labels that fire and the anomaly flag."""
    rows = Deployment(spark, folder).landing.rows
    timed = clean.time_columns(rows).drop("pickup_date", "pickup_year_month")
    labelled = rules.add_anomaly(timed)
    return labelled.select(*rows.columns, "trip_duration_minutes", "is_anomaly", "anomaly_reason")


def payment_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the lookup's validity flag and description, every row kept."""
    d = Deployment(spark, folder)
    return clean.payment_enrichment(d.landing.rows, d.lookup, lookup_rows=d.lookup_rows)


def valid_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with the payment flag and the revenue the trip counts toward."""
    d = Deployment(spark, folder)
    enriched = clean.payment_enrichment(d.landing.rows, d.lookup, with_description=False,
                                        lookup_rows=d.lookup_rows)
    return enriched.withColumn("valid_revenue", rules.valid_revenue())


def payment_lookup_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The payment lookup as stored, after its key and values are validated."""
    return Deployment(spark, folder).lookup
