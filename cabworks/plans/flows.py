"""End-to-end jobs over a deployment folder, writing their layers to a fresh
folder under the session's shared checkpoint folder and returning what they
wrote, read back.

Jobs that start from an existing bronze table take the given bronze rows as
its starting content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabworks.operators import checks, history, reports
from cabworks.operators.conform import to_bronze_rows
from cabworks.plans import loading
from cabworks.plans.context import DEFAULT_PERIOD, Deployment
from cabworks.plans.lake import Lake
from cabworks.schema import (BRONZE_REQUIRED, FACT_SCHEMA, INDICATOR_SCHEMA,
                             PAYMENT_SCHEMA, SILVER_COLUMNS, SILVER_REQUIRED)
from cabworks.sources.catalog import Published, publish, published_counts
from cabworks.sources.landing import Landing
from cabworks.sources.lookup import upsert_lookup, validate_lookup
from cabworks.session import new_workspace

#: Periods of the incremental batch the loading jobs apply.
BATCH_PERIODS = ("2024-08", "2024-11")


def _setup(spark: SparkSession, folder: str, name: str) -> tuple[Deployment, Lake]:
    return Deployment(spark, folder), Lake(spark, new_workspace(spark, name))


def _start_from_bronze(d: Deployment, lake: Lake) -> list[str]:
    """Bronze = the given bronze rows; silver, fact and indicators built from them."""
    loading.seed_bronze(lake, d.tables.bronze_trips)
    periods = loading.bronze_periods(lake.bronze.read())
    loading.clean_bronze_periods(lake, d, periods)
    dims = loading.build_dimensions(lake, d)
    loading.load_fact(lake, lake.silver.read(), dims, full_refresh=True)
    loading.refresh_indicators(lake)
    return periods


# ---------------------------------------------------------------- bronze

def bronze_period_load(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Bronze after replacing ``period`` with its landed file's rows."""
    d, lake = _setup(spark, folder, "bronze-period-load")
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loading.load_bronze_period(lake, d.landing, period)
    return lake.bronze.read()


def landed_file_ingest(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Bronze after loading every landed file it does not hold yet."""
    d, lake = _setup(spark, folder, "landed-file-ingest")
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loading.ingest_landed(lake, d.landing, force=force)
    return lake.bronze.read()


# ---------------------------------------------------------------- silver

def silver_period_clean(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Silver rows of one period, written to its partition and read back."""
    d, lake = _setup(spark, folder, "silver-period-clean")
    loading.clean_period(lake, d, period)
    return lake.silver.read().where(F.col("pickup_year_month") == period)


def silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Silver of every landed period, written in one job and read back."""
    d, lake = _setup(spark, folder, "silver-backfill")
    loading.backfill(lake, d)
    return lake.silver.read()


def stray_trip_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Trips brought back into silver although they came in another month's file."""
    d, lake = _setup(spark, folder, "stray-trip-recovery")
    loading.backfill(lake, d)
    return loading.recover_strays(lake, d)


def silver_partition_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from bronze's periods, then three periods rewritten from the landing.

    2024-08 and 2024-11 take the landed rows; 2025-04 has none and is cleared;
    the other periods stay as they were.
    """
    d, lake = _setup(spark, folder, "silver-partition-overwrite")
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loading.clean_bronze_periods(lake, d, loading.bronze_periods(lake.bronze.read()))
    periods = [*BATCH_PERIODS, "2025-04"]
    loading.write_silver(lake, d.silver(periods), periods)
    return lake.silver.read()


# ---------------------------------------------------------------- gold

def _incremental_batch(d: Deployment, lake: Lake) -> dict[str, DataFrame]:
    """Write the batch periods into silver, rebuild the dimensions, load the fact."""
    loading.write_silver(lake, d.silver(list(BATCH_PERIODS)), list(BATCH_PERIODS))
    dims = loading.build_dimensions(lake, d, list(BATCH_PERIODS))
    batch = lake.silver.read().where(F.col("pickup_year_month").isin(list(BATCH_PERIODS)))
    loading.load_fact(lake, batch, dims)
    return dims


def fact_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after an incremental load of the batch periods."""
    d, lake = _setup(spark, folder, "fact-incremental-load")
    _start_from_bronze(d, lake)
    _incremental_batch(d, lake)
    return lake.fact.read()


def indicator_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The stored indicators after an incremental fact load and a refresh."""
    d, lake = _setup(spark, folder, "indicator-refresh")
    _start_from_bronze(d, lake)
    _incremental_batch(d, lake)
    return loading.refresh_indicators(lake)


def _star_of_all_periods(d: Deployment, lake: Lake) -> None:
    loading.backfill(lake, d)
    loading.build_star(lake, d, run_checks=False)


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Full model build over silver of every landed period; the fact read back."""
    d, lake = _setup(spark, folder, "star-schema-build")
    loading.backfill(lake, d)
    loading.build_star(lake, d, run_checks=True)
    return lake.fact.read()


def period_refresh(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Indicators after refreshing one period end to end from its landed file."""
    d, lake = _setup(spark, folder, "period-refresh")
    _start_from_bronze(d, lake)
    indicators, _report = loading.refresh_period(lake, d, period)
    return indicators


def landing_folder_refresh(spark: SparkSession, folder: str, landing: Landing) -> DataFrame:
    """Indicators after refreshing every period whose delivered file is new or newer than bronze."""
    lake = Lake(spark, new_workspace(spark, "landing-folder-refresh"))
    d = Deployment(spark, folder, landing)
    loading.record_published(lake, _start_from_bronze(d, lake))
    loading.refresh_outdated(lake, d)
    return lake.indicators.read()


def indicator_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's months before and after the trips that new and re-delivered files add or remove."""
    d, lake = _setup(spark, folder, "indicator-corrections")
    loading.seed_bronze(lake, d.tables.bronze_trips)
    loading.clean_bronze_periods(lake, d, loading.bronze_periods(lake.bronze.read()))
    loading.publish_sums(lake)
    return loading.correct_indicators(lake, d, loading.outdated_files(lake, d.landing))


def month_span_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, estimated routes and fare quantiles of every span of months, from monthly summaries."""
    d, lake = _setup(spark, folder, "month-span-figures")
    loading.summarise_months(lake, d.silver())
    return loading.month_spans(lake)


# ---------------------------------------------------------------- checks

def _checked_star(spark: SparkSession, folder: str, name: str) -> checks.Star:
    d, lake = _setup(spark, folder, name)
    _star_of_all_periods(d, lake)
    return loading.star_from_lake(lake, d.lookup)


def data_check_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All declared data checks over the star of every landed period."""
    return checks.check_suite(_checked_star(spark, folder, "data-check-suite"))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated key values in the lookup, dimension and fact keys."""
    return checks.check_unique(_checked_star(spark, folder, "check-unique"))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL rows of the eight columns declared not null."""
    return checks.null_counts(_checked_star(spark, folder, "check-not-null"))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys without a row in their dimension."""
    return checks.orphan_keys(_checked_star(spark, folder, "check-relationships"))


def check_valid_total_range(spark: SparkSession, folder: str) -> DataFrame:
    """Valid trips in the fact whose charged total is negative."""
    return checks.out_of_range(_checked_star(spark, folder, "check-valid-total-range"))


def check_write_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the write-time constraints of bronze, silver and the lookup.

    The writes themselves enforce the same constraints and fail on any
    violation; this report counts them ahead of a load.
    """
    d = Deployment(spark, folder)
    bronze = to_bronze_rows(d.landing.rows)
    return (checks.constraint_counts(bronze, "bronze", not_null=BRONZE_REQUIRED)
            .unionByName(checks.constraint_counts(d.silver(), "silver", not_null=SILVER_REQUIRED))
            .unionByName(checks.constraint_counts(
                d.tables.payment_codes, "payment_type_reference",
                not_null=PAYMENT_SCHEMA.fieldNames(), unique=("payment_type",))))


# ---------------------------------------------------------------- lookup and layers

def payment_lookup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The lookup after applying the change batch, written to a new location."""
    d, lake = _setup(spark, folder, "payment-lookup-upsert")
    updated = upsert_lookup(d.lookup, d.tables.payment_code_changes)
    validate_lookup(updated)
    return lake.write_whole("bronze", "payment_type_reference", updated)


def payment_code_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each payment code, with the valid trips and revenue it accounts for."""
    d, lake = _setup(spark, folder, "payment-code-history")
    versions = history.add_versions(history.first_versions(d.lookup), d.tables.payment_code_changes)
    stored = lake.write_whole("bronze", "payment_code_history", versions)
    return history.revenue_by_version(reports.valid_trips(d.silver()), stored)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per period in bronze (all landed rows), silver and the fact."""
    d = Deployment(spark, folder)
    silver = d.silver()
    fact = d.fact(silver, hot_group_rows=None)
    return reports.layer_counts({
        "bronze": (to_bronze_rows(d.landing.rows), "source_year_month"),
        "silver": (silver, "pickup_year_month"),
        "fact": (fact, "pickup_year_month"),
    })


def layer_datasets(lake: Lake) -> list[Published]:
    return [
        Published("bronze", "yellow_tripdata", "table", lake.bronze.path, lake.bronze.schema,
                  "source_year_month"),
        Published("bronze", "payment_type_reference", "table",
                  lake.path("bronze", "payment_type_reference"), PAYMENT_SCHEMA),
        Published("silver", "trips", "table", lake.silver.path, lake.silver.schema,
                  "pickup_year_month"),
        Published("gold", "stg_trips", "view",
                  view_sql=f"SELECT {', '.join(SILVER_COLUMNS)} FROM silver.trips"),
        Published("gold", "dim_date", "table", lake.path("gold", "dim_date"),
                  lake.read_whole("gold", "dim_date").schema),
        Published("gold", "dim_vendor", "table", lake.path("gold", "dim_vendor"),
                  lake.read_whole("gold", "dim_vendor").schema),
        Published("gold", "dim_payment_type", "table", lake.path("gold", "dim_payment_type"),
                  PAYMENT_SCHEMA),
        Published("gold", "fct_trips", "table", lake.fact.path, FACT_SCHEMA, "pickup_year_month"),
        Published("gold", "mv_monthly_indicators", "table", lake.indicators.path,
                  INDICATOR_SCHEMA, "year_month"),
    ]


def layer_publication(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole flow, publish every dataset under its layer, count them."""
    d, lake = _setup(spark, folder, "layer-publication")
    loading.ingest_landed(lake, d.landing, force=True)
    lake.write_whole("bronze", "payment_type_reference", d.lookup)
    _star_of_all_periods(d, lake)
    datasets = layer_datasets(lake)
    publish(spark, datasets)
    return published_counts(spark, datasets)


def silver_database_copy(spark: SparkSession, folder: str, period: str = DEFAULT_PERIOD,
                         url: str | None = None, table: str = "SILVER_TRIPS",
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Serving-table rows of one period after copying it in twice (delete, then append).

    ``url`` names the serving database. Without it an embedded Derby database
    is created inside the job's working folder, which needs no server but is
    local to this machine, so it is for local runs only.
    """
    from cabworks.sources.jdbc import JdbcTable
    d, lake = _setup(spark, folder, "silver-database-copy")
    if url is None:
        if not lake.root.startswith(("file:", "/")):
            raise ValueError("an embedded serving database needs a local working folder; pass url")
        local_root = lake.root.removeprefix("file:")
        spark.sparkContext._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{local_root}/derby.log")
        url = f"jdbc:derby:{local_root}/serving;create=true"
    target = JdbcTable(url=url, table=table, properties=dict(properties or {}))
    loading.clean_period(lake, d, period, serving=target)
    loading.clean_period(lake, d, period, serving=target)
    out = target.read(spark, push_down=False).where(F.col("pickup_year_month") == period)
    return out.select(*SILVER_COLUMNS, F.col("processed_at").cast("timestamp").alias("processed_at"))
