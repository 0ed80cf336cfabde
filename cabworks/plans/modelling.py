"""Silver and the star schema built over every landed period, without writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabworks.operators import star
from cabworks.plans.context import Deployment
from cabworks.schema import SILVER_COLUMNS, TRIP_KEY_COLUMNS


def silver_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every landed period."""
    return Deployment(spark, folder).silver()


def staging_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as the one-to-one staging view of the modelling layer."""
    silver = Deployment(spark, folder).silver()
    silver.createOrReplaceTempView("stg_trips")
    return spark.table("stg_trips").select(*SILVER_COLUMNS)


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension over the distinct pickup dates of silver."""
    return star.dim_date(Deployment(spark, folder).silver())


def dim_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor dimension over the distinct vendors of silver."""
    return star.dim_vendor(Deployment(spark, folder).silver())


def dim_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    """Payment dimension: the lookup plus the unknown member."""
    return star.dim_payment_type(Deployment(spark, folder).lookup)


def occurrence_number(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows numbered within groups of equal key trip fields."""
    return star.occurrence_number(Deployment(spark, folder).silver()).select(*SILVER_COLUMNS,
                                                                             "dedup_seq")


def trip_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """The nine key fields, the occurrence number and the trip key of every silver row."""
    numbered = star.occurrence_number(Deployment(spark, folder).silver())
    return numbered.select(*TRIP_KEY_COLUMNS, "dedup_seq", star.surrogate_key().alias("trip_sk"))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The trip fact over silver of every landed period."""
    d = Deployment(spark, folder)
    return d.fact(d.silver())
