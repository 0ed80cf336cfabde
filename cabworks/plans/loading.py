"""Loading jobs: bronze loads, silver cleaning, fact loads and indicator refreshes.

Every job replaces whole periods, so rerunning it (after a failure, say)
gives the same tables: a period is either rewritten completely or left as it
was, and nothing is appended twice.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.functions import FILE_PERIOD_PATTERN, file_period, period_label, previous_period
from cabworks.operators import clean, corrections, reports, star, strays, summaries
from cabworks.operators.checks import Star, check_suite
from cabworks.operators.conform import to_bronze_rows
from cabworks.plans.context import Deployment
from cabworks.plans.lake import Lake
from cabworks.schema import BRONZE_REQUIRED, SILVER_REQUIRED, TRIP_COLUMNS
from cabworks.sources.jdbc import JdbcTable, replace_period_rows
from cabworks.sources.lake import enforce_not_null
from cabworks.sources.landing import Landing
from cabworks.session import checkpoint_root


# ---------------------------------------------------------------- bronze

def load_bronze_period(lake: Lake, landing: Landing, period: str) -> int:
    """Replace bronze period ``period`` with its file's rows, unfiltered.

    Fails when the file has not landed. An empty file clears the period.
    Returns the number of rows loaded, counted during the write.
    """
    rows = to_bronze_rows(landing.period_rows(period), period)
    result = lake.bronze.replace_periods(enforce_not_null(rows, BRONZE_REQUIRED), [period])
    return int(result["rows"])


def files_to_ingest(lake: Lake, landing: Landing, force: bool = False) -> list[str]:
    """Landed files bronze does not hold yet (all of them when forced).

    The listing has one row per file and bronze contributes its distinct
    file names (a map-side combined aggregate), so the names collected here
    are bounded by the number of delivered files.
    """
    listing = landing.listing.select("file_name")
    if not force:
        held = lake.bronze.read().select(F.col("source_file").alias("file_name")).distinct()
        listing = listing.join(held, "file_name", "left_anti")
    return sorted(r.file_name for r in listing.collect())


def ingest_landed(lake: Lake, landing: Landing, force: bool = False) -> dict[str, int]:
    """Load every new landed file (or all, forced) into bronze in one write.

    Each file replaces the period in its name; an empty file clears its
    period. Returns the rows loaded per file, counted during the write.
    """
    return load_files(lake, landing, files_to_ingest(lake, landing, force))


def load_files(lake: Lake, landing: Landing, names: Sequence[str]) -> dict[str, int]:
    """Replace the periods of these landed files in bronze, in one write; rows per file."""
    if not names:
        return {}
    periods = {n: _period_of(n) for n in names}
    if nameless := [n for n, p in periods.items() if p is None]:
        raise ValueError(f"no period in the names of landed files: {', '.join(nameless)}")
    rows = to_bronze_rows(landing.files_rows(list(periods)))
    lake.bronze.replace_periods(enforce_not_null(rows, BRONZE_REQUIRED),
                                sorted(set(periods.values())))
    written = (lake.bronze.read()
               .where(F.col("source_year_month").isin(sorted(set(periods.values())))
                      & F.col("source_file").isin(list(periods)))
               .groupBy("source_file").count().collect())
    per_file = {r.source_file: int(r["count"]) for r in written}
    return {n: per_file.get(n, 0) for n in periods}


def _period_of(file_name: str) -> str | None:
    m = re.search(FILE_PERIOD_PATTERN, file_name)
    return m.group(1) if m else None


# ---------------------------------------------------------------- silver

def write_silver(lake: Lake, rows: DataFrame, periods: Sequence[str]) -> dict[str, dict[str, int]]:
    """Replace the listed silver periods with ``rows``; report counts per period.

    Total, valid and anomalous rows per period are read back from the
    written partitions (two boolean columns, partitions pruned); the
    ``'total'`` entry sums them across periods.
    """
    lake.silver.replace_periods(enforce_not_null(rows, SILVER_REQUIRED), list(periods))
    written = (lake.silver.read().where(F.col("pickup_year_month").isin(list(periods)))
               .groupBy("pickup_year_month")
               .agg(F.count(F.lit(1)).alias("total"),
                    F.count_if(F.col("is_valid_trip")).alias("valid"),
                    F.count_if(F.col("is_anomaly")).alias("anomalous")).collect())
    found = {r.pickup_year_month: r for r in written}
    counts = {p: {k: int(found[p][k]) if p in found else 0 for k in ("total", "valid", "anomalous")}
              for p in periods}
    counts["total"] = {k: sum(c[k] for c in counts.values()) for k in ("total", "valid", "anomalous")}
    return counts


def clean_period(lake: Lake, deployment: Deployment, period: str,
                 serving: JdbcTable | None = None) -> dict:
    """Clean one landed period into silver; fails when its file has not landed.

    With ``serving`` the written period is also copied to that relational
    table (its rows for the period deleted, then appended).
    """
    deployment.landing.require_landed(period)
    counts = write_silver(lake, deployment.silver([period]), [period])
    if serving is not None:
        rows = lake.silver.read().where(F.col("pickup_year_month") == period)
        replace_period_rows(lake.spark, serving, rows, period)
    return counts


def backfill(lake: Lake, deployment: Deployment, periods: Sequence[str] | None = None) -> dict:
    """Clean several periods in one job, each row against its own file's period.

    Fails before anything is written when a period's file has not landed.
    """
    periods = list(periods) if periods is not None else deployment.landed_periods
    deployment.landing.require_all_landed(periods)
    return write_silver(lake, deployment.silver(periods), periods)


def clean_bronze_periods(lake: Lake, deployment: Deployment, periods: Sequence[str]) -> dict:
    """Silver of the listed periods from the rows bronze holds for them."""
    bronze = lake.bronze.read().where(F.col("source_year_month").isin(list(periods)))
    return write_silver(lake, deployment.silver_from_bronze(bronze), periods)


# ---------------------------------------------------------------- gold

def build_dimensions(lake: Lake, deployment: Deployment,
                     periods: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Rebuild the dimensions over all of silver and return them read back.

    With ``periods`` only those silver periods are read: a date belongs to
    exactly one period, so the date dimension keeps its rows of the other
    periods and takes the listed periods' dates anew; vendors come from the
    per-period vendor table, whose listed periods are replaced. The result
    equals a full rebuild. Each dimension is replaced whole. If an earlier write
    of the date dimension was stopped and left none, all of silver is read again.
    """
    silver = lake.silver.read()
    if periods is None or not lake.fact.exists() or not lake.has_whole("gold", "dim_date"):
        scoped, periods = silver, None
    else:
        scoped = silver.where(F.col("pickup_year_month").isin(list(periods)))
    vendors = (scoped.where(F.col("vendor_id").isNotNull())
               .select("vendor_id", "pickup_year_month").distinct())
    if periods is None:
        lake.vendor_periods.overwrite_all(vendors)
        dates = star.dim_date(silver)
    else:
        lake.vendor_periods.replace_periods(vendors, list(periods))
        checkpoint_root(lake.spark)
        kept = lake.read_whole("gold", "dim_date").where(~F.col("year_month").isin(list(periods)))
        dates = kept.unionByName(star.dim_date(scoped)).checkpoint()
    dims = {
        "dim_date": dates,
        "dim_vendor": star.dim_vendor(lake.vendor_periods.read()),
        "dim_payment_type": star.dim_payment_type(deployment.lookup),
    }
    return {name: lake.write_whole("gold", name, df) for name, df in dims.items()}


def load_fact(lake: Lake, silver_batch: DataFrame, dims: dict[str, DataFrame],
              period: str | Sequence[str] | None = None, full_refresh: bool = False,
              hot_group_rows: int | None = star.DEFAULT_HOT_GROUP_ROWS) -> None:
    """Load the fact from a silver batch.

    A full refresh (or the first run) rebuilds the table from the batch. An
    incremental run replaces every period present in the batch, or only the
    ``period`` or periods named (cleared if the batch has no rows for them), and keeps
    the others. Keys are numbered within a period, so an incremental load
    equals a full rebuild.
    """
    batch, periods = silver_batch, [period] if isinstance(period, str) else period
    if periods is not None:
        batch = batch.where(F.col("pickup_year_month").isin(list(periods)))
    fact = star.fact_trips(batch, dims["dim_date"], dims["dim_payment_type"],
                           hot_group_rows=hot_group_rows)
    # Partitions follow the periods and their sizes, so files do too.
    fact = fact.hint("rebalance", "pickup_year_month")
    if full_refresh or not lake.fact.exists():
        lake.fact.overwrite_all(fact)
    elif periods is not None:
        lake.fact.replace_periods(fact, list(periods))
    else:
        lake.fact.replace_periods(fact)


def refresh_indicators(lake: Lake, periods: Sequence[str] | None = None) -> DataFrame:
    """Recompute the stored indicators from the fact and return the table.

    Without ``periods`` the whole fact is read and the table replaced; with
    them only those months are recomputed (the month is a grouping key, so
    the other rows cannot change) and only their partitions rewritten.
    """
    fact = lake.fact.read()
    if periods is None:
        lake.indicators.overwrite_all(reports.monthly_indicators(fact))
    else:
        scoped = fact.where(F.col("pickup_year_month").isin(list(periods)))
        months = [p.replace("-", "") for p in periods]
        lake.indicators.replace_periods(reports.monthly_indicators(scoped), months)
    return lake.indicators.read()


def star_from_lake(lake: Lake, lookup: DataFrame) -> Star:
    return Star(lookup=lookup, dim_date=lake.read_whole("gold", "dim_date"),
                dim_vendor=lake.read_whole("gold", "dim_vendor"),
                dim_payment_type=lake.read_whole("gold", "dim_payment_type"),
                fact=lake.fact.read())


def build_star(lake: Lake, deployment: Deployment, run_checks: bool = True,
               raise_on_failure: bool = False) -> DataFrame | None:
    """Full model build from silver: staging view, dimensions, fact, indicators, checks.

    Returns the check report (written to the lake) when checks run.
    """
    silver = lake.silver.read()
    silver.createOrReplaceTempView("stg_trips")
    dims = build_dimensions(lake, deployment)
    load_fact(lake, silver, dims, full_refresh=True)
    refresh_indicators(lake)
    if not run_checks:
        return None
    return run_check_suite(lake, deployment, raise_on_failure)


class ChecksFailed(AssertionError):
    """At least one data check failed (publication is not undone)."""


def run_check_suite(lake: Lake, deployment: Deployment, raise_on_failure: bool = False,
                    periods: Sequence[str] | None = None) -> DataFrame:
    """Run the declared checks and store the report.

    With ``periods`` the key, NULL and range checks read only those fact
    partitions: a trip key hashes the pickup time, so keys of different periods
    never collide, and earlier periods were checked when they were loaded.
    Relationships are checked over the whole fact, because a changed dimension
    can leave rows of any period without their member.
    """
    built = star_from_lake(lake, deployment.lookup)
    if periods is not None:
        built = Star(lookup=built.lookup, dim_date=built.dim_date, dim_vendor=built.dim_vendor,
                     dim_payment_type=built.dim_payment_type,
                     fact=built.fact.where(F.col("pickup_year_month").isin(list(periods))),
                     whole_fact=built.fact)
    report = lake.write_whole("gold", "check_report", check_suite(built))
    if raise_on_failure:
        require_passed(report)
    return report


def require_passed(report: DataFrame) -> None:
    if not report.where(~F.col("passed")).isEmpty():
        raise ChecksFailed("data checks failed; see the check report")


# ---------------------------------------------------------------- refresh

def resolve_period(explicit: str | None = None, configured: str | None = None,
                   today: dt.date | None = None) -> str:
    """The period to refresh: explicit, else configured, else last month."""
    if explicit:
        return explicit
    if configured:
        return configured
    today = today or dt.date.today()
    return previous_period(f"{today.year:04d}-{today.month:02d}")


def refresh_period(lake: Lake, deployment: Deployment, period: str | None = None,
                   configured: str | None = None, raise_on_failure: bool = False
                   ) -> tuple[DataFrame, DataFrame]:
    """Refresh one period end to end and return (indicators, check report).

    Bronze load, silver clean from the new bronze rows, dimensions rebuilt
    over all silver, fact period replaced, indicators refreshed, then the
    checks; a failed check does not undo the publication.
    """
    p = resolve_period(period, configured)
    load_bronze_period(lake, deployment.landing, p)
    return _publish_periods(lake, deployment, [p], raise_on_failure)


def _publish_periods(lake: Lake, deployment: Deployment, periods: list[str],
                     raise_on_failure: bool, started: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Carry bronze periods through silver, dimensions, fact and indicators; check them.

    The periods are recorded as published last, so a stopped run is made up for.
    """
    clean_bronze_periods(lake, deployment, periods)
    dims = build_dimensions(lake, deployment, periods)
    load_fact(lake, lake.silver.read(), dims, period=periods)
    indicators = refresh_indicators(lake, periods)
    report = run_check_suite(lake, deployment, periods=periods)
    record_published(lake, periods, started)
    if raise_on_failure:
        require_passed(report)
    return indicators, report


def record_published(lake: Lake, periods: Sequence[str], started: dt.datetime | None = None) -> None:
    """Note that these periods are published from what bronze holds now.

    A period without bronze rows counts as loaded when the run ``started``.
    """
    loads = (lake.bronze.read().where(F.col("source_year_month").isin(list(periods)))
             .groupBy(F.col("source_year_month").alias("period")).agg(F.max("ingested_at").alias("loaded")))
    listed = lake.spark.createDataFrame([(p,) for p in periods], "period string")
    as_of = F.coalesce("loaded", F.lit(started or dt.datetime.now(dt.timezone.utc)))
    lake.published.replace_periods(listed.join(loads, "period", "left").select(as_of.alias("bronze_as_of"), "period"),
                                   list(periods))


def outdated_files(lake: Lake, landing: Landing) -> list[str]:
    """Landed files whose period was never loaded, or was loaded before the file landed.

    A file without rows leaves none in bronze; its load is known from the record of
    published periods. Fails when a listed file has no period in its name.
    """
    nameless = landing.listing.where(file_period("file_name").isNull()).select("file_name").collect()
    if nameless:
        raise ValueError(f"no period in the names of landed files: {', '.join(r.file_name for r in nameless)}")
    held = (lake.bronze.read().select(F.col("source_year_month").alias("period"), F.col("ingested_at").alias("loaded"))
            .unionAll(lake.published.read().select("period", "bronze_as_of"))
            .groupBy("period").agg(F.max("loaded").alias("loaded")))
    stale = (landing.listing.withColumn("period", file_period("file_name")).join(held, "period", "left")
             .where(F.col("loaded").isNull() | (F.col("landed_at") > F.col("loaded"))))
    return sorted(r.file_name for r in stale.select("file_name").collect())


def unpublished_periods(lake: Lake) -> list[str]:
    """Periods whose bronze rows are newer than what was published of them, if anything was."""
    loads = lake.bronze.read().groupBy(F.col("source_year_month").alias("period")).agg(F.max("ingested_at").alias("loaded"))
    behind = (loads.join(lake.published.read(), "period", "left")
              .where(F.col("bronze_as_of").isNull() | (F.col("loaded") > F.col("bronze_as_of"))))
    return sorted(r.period for r in behind.select("period").collect())


def refresh_outdated(lake: Lake, deployment: Deployment, raise_on_failure: bool = False) -> dict[str, int]:
    """Bring every missing or outdated period up to date, from bronze to the indicators.

    Periods that an earlier, stopped run loaded but didn't publish are published too.
    All such periods go through each layer together. Other periods stay as they are, and
    a file without rows clears its period. Returns the rows loaded per file; the check
    report is stored in the lake.
    """
    started = dt.datetime.now(dt.timezone.utc)
    names = outdated_files(lake, deployment.landing)
    loaded = load_files(lake, deployment.landing, names)
    periods = sorted({_period_of(n) for n in names} | set(unpublished_periods(lake)))
    if periods:
        _publish_periods(lake, deployment, periods, raise_on_failure, started)
    return loaded


# ---------------------------------------------------------------- corrections

SUM_KEYS = ("vendor_id", "pickup_year_month")


def publish_sums(lake: Lake) -> None:
    """Store the exact sums of all of silver and the indicators they stand for."""
    sums = corrections.exact_sums(reports.valid_trips(lake.silver.read()), SUM_KEYS)
    lake.indicator_sums.overwrite_all(sums.withColumn("delivered_at", F.lit(None).cast("timestamp")))
    lake.indicators.overwrite_all(corrections.indicators_of(lake.indicator_sums.read()))


def correct_indicators(lake: Lake, deployment: Deployment, names: Sequence[str]) -> DataFrame:
    """Bring the stored sums and indicators up to these landed files by the trips that changed.

    Only the files' own periods are read, in silver and in the landing. Their sums, silver
    and bronze are replaced in this order. Sums know the file they include, so a run that
    was stopped can be repeated without applying a change twice. Returns every vendor's
    months, also unchanged ones, before and after; this report is stored in the lake.
    """
    listing = deployment.landing.listing.where(F.col("file_name").isin(list(names)))
    landed = {_period_of(r.file_name): r.landed_at for r in listing.select("file_name", "landed_at").collect()}
    known = lake.indicator_sums.read()
    included = {(r.pickup_year_month, r.delivered_at) for r in known.where(F.col("pickup_year_month").isin(list(landed)))
                .select("pickup_year_month", "delivered_at").distinct().collect()}
    periods = sorted(p for p, at in landed.items() if (p, at) not in included)

    before = reports.valid_trips(lake.silver.read()).where(F.col("pickup_year_month").isin(periods))
    after = reports.valid_trips(deployment.silver(periods)) if periods else before
    # The month follows from the pickup; carried along as text, it would have all trips sorted.
    changed = (corrections.surplus(before, after, TRIP_COLUMNS, keep=("valid_revenue",))
               .withColumn("pickup_year_month", period_label("tpep_pickup_datetime")))
    checkpoint_root(lake.spark)
    signed = changed.withColumn("added", F.col("change") > 0)
    # A few rows for each vendor and month from here on.
    deltas = corrections.exact_sums(signed, [*SUM_KEYS, "added"], F.col("change")).checkpoint()
    sums = corrections.add_sums(known.drop("delivered_at"), deltas.drop("added"), by=SUM_KEYS)
    moved = deltas.groupBy(*SUM_KEYS).agg(F.sum(F.when(~F.col("added"), -F.col("trips"))).alias("removed"),
                                          F.sum(F.when(F.col("added"), F.col("trips"))).alias("added"))
    held = corrections.indicators_of(known, "pickup_year_month").select(
        *SUM_KEYS, F.col("total_trips").alias("trips_before"),
        F.col("total_valid_revenue").alias("revenue_before"))
    same = lambda other: [F.col(f"s.{k}").eqNullSafe(F.col(f"{other}.{k}")) for k in SUM_KEYS]
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    report = (corrections.indicators_of(sums, "pickup_year_month").alias("s").join(moved.alias("m"), same("m"), "left")
              .join(held.alias("h"), same("h"), "left")
              .select("s.vendor_id", "year_month", number("trips_before"), number("removed").alias("trips_removed"),
                      number("added").alias("trips_added"), "total_trips", "revenue_before", "total_valid_revenue",
                      "avg_ticket", "avg_distance"))
    report = lake.write_whole("gold", "indicator_corrections", report)

    if periods:
        at = F.create_map(*[F.lit(x) for p in periods for x in (p, landed[p])])
        fresh = (sums.where(F.col("pickup_year_month").isin(periods))
                 .withColumn("delivered_at", at[F.col("pickup_year_month")]).checkpoint())
        months = [p.replace("-", "") for p in periods]
        lake.indicators.replace_periods(corrections.indicators_of(fresh.where("trips > 0")), months)
        lake.indicator_sums.replace_periods(fresh, periods)
    if landed:
        write_silver(lake, deployment.silver(sorted(landed)), sorted(landed))
        load_files(lake, deployment.landing, names)
    return report


def recover_strays(lake: Lake, deployment: Deployment) -> DataFrame:
    """Add trips that came in another month's file to their silver periods; return them.

    Copies of trips that silver has stay out, and strays equal in every column come back
    once. No silver row is changed. The rows recovered and left out per file are stored as a
    report. Running it again finds all of them in silver.
    """
    found = strays.stray_trips(deployment.landing.rows, deployment.landed_periods)
    marked = lake.write_whole("silver", "_strays", strays.mark_resent(found, lake.silver.read()))
    lake.write_whole("silver", "stray_report", marked.groupBy("source_file").agg(
        F.count_if(~F.col("resent")).alias("recovered_rows"), F.count_if("resent").alias("resent_copies")))
    # One row of each group as it was delivered; grouping columns would lose the sign of a zero.
    missing = (marked.where(~F.col("resent")).groupBy(*[F.col(c).alias(f"_{c}") for c in TRIP_COLUMNS])
               .agg(F.any_value(F.struct(*TRIP_COLUMNS)).alias("trip")).select("trip.*"))
    recovered = lake.write_whole("silver", "_recovered", clean.enrich_and_label(
        missing, deployment.lookup, deployment.lookup_rows))
    lake.silver.append(recovered)
    return recovered


# ---------------------------------------------------------------- summaries

def summarise_months(lake: Lake, silver: DataFrame, periods: Sequence[str] | None = None) -> None:
    """Store a summary of each month's trips; with ``periods`` only those months' are made anew."""
    if periods is None:
        lake.month_summaries.overwrite_all(summaries.month_summaries(silver))
    else:
        scoped = silver.where(F.col("pickup_year_month").isin(list(periods)))
        lake.month_summaries.replace_periods(summaries.month_summaries(scoped), list(periods))


def month_spans(lake: Lake) -> DataFrame:
    """Figures of every span of months, from the stored summaries alone."""
    stored = lake.month_summaries.read()
    months = sorted(r.pickup_year_month for r in stored.select("pickup_year_month").distinct().collect())
    return summaries.span_figures(stored, months)


def seed_bronze(lake: Lake, bronze_rows: DataFrame) -> None:
    """Make ``bronze_rows`` the bronze table's starting content."""
    lake.bronze.overwrite_all(bronze_rows)


def bronze_periods(bronze_rows: DataFrame) -> list[str]:
    """Distinct load periods of bronze rows (bounded by the number of files)."""
    rows = bronze_rows.select("source_year_month").distinct().collect()
    return sorted(r.source_year_month for r in rows if r.source_year_month)

