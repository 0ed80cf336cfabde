"""Cleaning: period filter, payment enrichment, time columns, labels.

Silver is built from conformed rows that carry the period they were loaded
for (``source_year_month``). Every step is a narrow transformation, so the
whole chain runs in one scan stage; the payment lookup is a broadcast side.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.functions import (duration_minutes, file_period, in_period, month_start_literal, next_period, period_label,
                                period_number, period_to_int)
from cabworks.operators.conform import conform_schema
from cabworks.operators.joins import bounded_broadcast
from cabworks.operators.rules import add_anomaly, add_validity, valid_revenue
from cabworks.schema import SILVER_COLUMNS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def pickup_in_row_period(period_col: str | Column, pickup: str = PICKUP) -> Column:
    """Pickup present and in the row's own period (``'YYYY-MM'`` column)."""
    p = F.col(period_col) if isinstance(period_col, str) else period_col
    return F.col(pickup).isNotNull() & (period_number(pickup) == period_to_int(p))


def coarse_period_bounds(periods: Sequence[str], pickup: str = PICKUP) -> Column:
    """A range covering all listed periods; pushed to the Parquet scan."""
    first, last = min(periods), max(periods)
    return ((F.col(pickup) >= month_start_literal(first))
            & (F.col(pickup) < month_start_literal(next_period(last))))


def listed_periods_condition(periods: Sequence[str], file_col: str = "source_file",
                             pickup: str = PICKUP, files: Sequence[str] | None = None) -> Column:
    """Row in one of the listed periods' files with its pickup in that period.

    With the names of the periods' ``files``, the test is an OR of (file name,
    literal month range) pairs, which reach the Parquet scan. Without, a row's
    period is read off the end of its file name (``2024-07.parquet``). What comes
    before the period in a name doesn't matter.
    """
    covering = coarse_period_bounds(periods, pickup)
    ending = slice(-len("2024-07.parquet"), -len(".parquet"))
    if not files:
        period = F.substring(file_col, ending.start, len("2024-07"))
        return period.isin(list(periods)) & covering & pickup_in_row_period(period, pickup)
    pairs = [(F.col(file_col) == F.lit(f)) & in_period(pickup, f[ending]) for f in sorted(set(files))]
    return F.col(file_col).isin(list(files)) & covering & reduce(or_, pairs)


def period_filter(raw: DataFrame, periods: Sequence[str] | None = None,
                  file_col: str = "source_file", pickup: str = PICKUP,
                  files: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose pickup lies in the month of the file they arrived in.

    NULL pickups are dropped. With ``periods`` given, only those periods'
    files are read and each is tested against its literal month range;
    otherwise each row's period is taken from its file name.
    """
    if periods:
        return raw.where(listed_periods_condition(periods, file_col, pickup, files))
    return raw.where(pickup_in_row_period(file_period(file_col), pickup))


def time_columns(df: DataFrame, pickup: str = PICKUP, dropoff: str = DROPOFF) -> DataFrame:
    """Add ``pickup_date``, ``pickup_year_month`` and ``trip_duration_minutes``."""
    return df.withColumns({
        "pickup_date": F.to_date(F.col(pickup)),
        "pickup_year_month": F.when(F.col(pickup).isNotNull(), period_label(pickup)),
        "trip_duration_minutes": duration_minutes(pickup, dropoff),
    })


def lookup_side(lookup: DataFrame, with_description: bool = True) -> DataFrame:
    """The lookup keyed by a bigint code, ready to join trips on."""
    cols = [F.col("payment_type").cast("bigint").alias("_payment_code"), F.col("is_valid_payment")]
    if with_description:
        cols.append(F.col("payment_description"))
    return lookup.select(*cols)


def payment_enrichment(df: DataFrame, lookup: DataFrame, with_description: bool = True,
                       lookup_rows: int | None = None) -> DataFrame:
    """Attach the lookup's flag (and description) by numeric payment code.

    A left join: every trip is kept; a NULL or unknown code gets NULLs. The
    lookup key is unique, so no trip is repeated.
    """
    side = bounded_broadcast(lookup_side(lookup, with_description), known_rows=lookup_rows)
    return (df.join(side, F.col("payment_type") == F.col("_payment_code"), "left")
              .drop("_payment_code"))


def label_trips(df: DataFrame) -> DataFrame:
    """Validity labels, anomaly labels and valid revenue on enriched rows."""
    return add_anomaly(add_validity(df)).withColumn("valid_revenue", valid_revenue())


def enrich_and_label(kept: DataFrame, lookup: DataFrame, lookup_rows: int | None = None
                     ) -> DataFrame:
    """Silver columns of conformed, in-period rows: enriched, timed and labelled."""
    enriched = payment_enrichment(kept, lookup, with_description=False, lookup_rows=lookup_rows)
    return label_trips(time_columns(enriched)).select(*SILVER_COLUMNS)


def clean_conformed(rows: DataFrame, lookup: DataFrame, period_col: str = "source_year_month",
                    lookup_rows: int | None = None) -> DataFrame:
    """Silver rows from conformed rows that carry their load period.

    Keeps in-period pickups only, so a row never enters another period even
    when that period is loaded too, then enriches and labels. Rows are never
    dropped for failing a rule.
    """
    return enrich_and_label(rows.where(pickup_in_row_period(period_col)), lookup, lookup_rows)


def clean_landed(raw: DataFrame, lookup: DataFrame, periods: Sequence[str] | None = None,
                 lookup_rows: int | None = None,
                 files: Sequence[str] | None = None) -> DataFrame:
    """Silver rows straight from raw landed rows (provider names, ``source_file``).

    With ``periods`` the period test is the per-file literal ranges of
    ``period_filter``; without, each row's period comes from its file name.
    """
    if periods:
        kept = conform_schema(period_filter(raw, periods, files=files), keep=("source_file",))
        return enrich_and_label(kept, lookup, lookup_rows)
    conformed = (conform_schema(raw, keep=("source_file",))
                 .withColumn("source_year_month", file_period("source_file")))
    return clean_conformed(conformed, lookup, lookup_rows=lookup_rows)
