"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Trip times are zoneless wall-clock values; nothing here
depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pattern of the period inside a landed file name, e.g. ``trips_2024-07.parquet``.
FILE_PERIOD_PATTERN = r"(\d{4}-\d{2})\.parquet$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_label(ts: str | Column) -> Column:
    """``'YYYY-MM'`` of a timestamp or date, from its calendar date.

    ``to_date`` of a zoneless time takes its calendar date without any zone,
    and formatting a date cannot leave its month in any session zone.
    """
    return F.date_format(F.to_date(col(ts)), "yyyy-MM")


def period_number(ts: str | Column) -> Column:
    """The month of a timestamp as an integer ``yyyymm``."""
    t = col(ts)
    return F.year(t) * 100 + F.month(t)


def period_to_int(period: str | Column) -> Column:
    """``'YYYY-MM'`` to the integer ``yyyymm``."""
    return F.replace(col(period), F.lit("-"), F.lit("")).try_cast("int")


def file_period(file_name: str | Column, pattern: str = FILE_PERIOD_PATTERN) -> Column:
    """The ``'YYYY-MM'`` period in a landed file name, NULL when absent."""
    return F.nullif(F.regexp_extract(col(file_name), pattern, 1), F.lit(""))


def base_name(path: str | Column) -> Column:
    """Last segment of a path or URI."""
    return F.element_at(F.split(col(path), "/"), -1)


def month_start_literal(period: str) -> Column:
    """First instant of a ``'YYYY-MM'`` period as a zoneless literal."""
    year, month = (int(p) for p in period.split("-"))
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-{month:02d}-01 00:00:00'")


def next_period(period: str) -> str:
    year, month = (int(p) for p in period.split("-"))
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}"


def previous_period(period: str) -> str:
    year, month = (int(p) for p in period.split("-"))
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return f"{year:04d}-{month:02d}"


def in_period(ts: str | Column, period: str) -> Column:
    """Half-open month range test; a plain range so Parquet can push it down."""
    t = col(ts)
    return (t >= month_start_literal(period)) & (t < month_start_literal(next_period(period)))


def duration_minutes(start: str | Column, end: str | Column) -> Column:
    """Minutes between two times, each cut to whole seconds first, unrounded."""
    return (F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))) / F.lit(60.0)


def date_key(d: str | Column) -> Column:
    """A date as the integer ``yyyymmdd``."""
    return F.date_format(col(d), "yyyyMMdd").cast("int")


def day_name(d: str | Column) -> Column:
    """English day name, capitalised and unpadded ('Monday')."""
    return F.date_format(col(d), "EEEE")


def is_weekend(d: str | Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(col(d)) >= 5


def join_labels(labelled: list[Column], sep: str = ", ") -> Column:
    """Join the non-NULL labels in order; NULL when none is present."""
    return F.nullif(F.concat_ws(sep, *labelled), F.lit(""))
