"""Joins against small dimension-like tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest side broadcast to every task. A lookup or dimension above it is
#: joined by an ordinary shuffle join instead.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is proven small.

    The count reads at most ``max_rows + 1`` rows. Above the bound the frame is
    returned unmarked and Spark (with adaptive execution) picks the join.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df
