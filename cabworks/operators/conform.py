"""Renaming, conforming and lineage stamping of raw trip rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.functions import base_name, file_period
from cabworks.schema import RENAME_MAP, TRIP_FIELDS


def rename_columns(df: DataFrame, mapping: dict[str, str] = RENAME_MAP) -> DataFrame:
    """Give provider columns their conformed names; absent names are skipped.

    Other columns keep their name, type and position.
    """
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present) if present else df


def conform_schema(df: DataFrame, fields=TRIP_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep exactly the known trip columns, in table order and types.

    Provider names are renamed first. A known column the input lacks becomes a
    typed NULL; other columns are dropped, except those named in ``keep``,
    which follow unchanged. Casts follow the session's ANSI setting, so with
    ANSI on a value that does not fit fails the job.
    """
    renamed = rename_columns(df)
    present = {c.lower(): c for c in renamed.columns}
    out: list[Column] = []
    for name, dtype in fields:
        source = present.get(name.lower())
        expr = F.col(source) if source is not None else F.lit(None)
        out.append(expr.cast(dtype).alias(name))
    return renamed.select(*out, *[F.col(k) for k in keep])


def stamp_lineage(df: DataFrame, period: str | Column, source_file: str | Column | None = None,
                  ingested_at: Column | None = None) -> DataFrame:
    """Add ``source_file``, ``source_year_month`` and ``ingested_at``.

    ``source_file`` defaults to the base name of the row's own ``source_file``
    column; ``period`` is the requested period, whatever the pickup time.
    ``ingested_at`` defaults to the query's start instant, one value per load.
    """
    if source_file is None:
        source_file = base_name(F.col("source_file"))
    elif isinstance(source_file, str):
        source_file = F.lit(source_file)
    period_col = F.lit(period) if isinstance(period, str) else period
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return df.withColumns({
        "source_file": source_file.cast("string"),
        "source_year_month": period_col.cast("string"),
        "ingested_at": stamp.cast("timestamp"),
    })


def to_bronze_rows(raw: DataFrame, period: str | Column | None = None,
                   ingested_at: Column | None = None) -> DataFrame:
    """Raw landed rows (with ``source_file``) as bronze rows: conformed, stamped.

    Without ``period`` each row is stamped with the period in its own file name.
    """
    conformed = conform_schema(raw, keep=("source_file",))
    if period is None:
        period = file_period(F.col("source_file"))
    return stamp_lineage(conformed, period, None, ingested_at)
