"""Corrected trips: which added row of a re-delivered file stands for which removed one."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabworks.operators.corrections import surplus

#: Rows of one side that are assigned at once. A larger block is cut into such parts.
PART_ROWS = 400


def cheapest_pairs(cost: np.ndarray) -> list[tuple[int, int]]:
    """As many pairs of a row and a column as possible, each used once, with the least total cost.

    Pairs are added one at a time along the cheapest way to free a partner for one more
    row; such a way may exchange partners made before, so the total stays least.
    """
    rows, columns = cost.shape
    partner = np.full(columns, -1)
    free = np.ones(rows, bool)
    for _ in range(min(rows, columns)):
        reach = np.where(free, 0.0, np.inf)
        arrive, came_from = np.full(columns, np.inf), np.zeros(columns, int)
        while True:
            by_row = reach[:, None] + cost
            nearest = by_row.argmin(axis=0)
            offer = by_row[nearest, np.arange(columns)]
            # Only a cheaper way replaces one, so ways never turn back on themselves.
            came_from = np.where(offer < arrive, nearest, came_from)
            arrive = np.minimum(arrive, offer)
            taken = np.flatnonzero(partner >= 0)
            back = arrive[taken] - cost[partner[taken], taken]
            better = back < reach[partner[taken]]
            if not better.any():
                break
            reach[partner[taken[better]]] = back[better]
        column = int(np.where(partner < 0, arrive, np.inf).argmin())
        while True:
            row = int(came_from[column])
            before = np.flatnonzero(partner == row)
            partner[column] = row
            if free[row]:
                free[row] = False
                break
            column = int(before[before != column][0])
    return [(int(partner[c]), c) for c in np.flatnonzero(partner >= 0).tolist()]


def _matched(removed: Column, added: Column) -> Column:
    """Places of the rows that belong together, as an array of (removed, added)."""
    differing = lambda a, b: (np.stack(a)[:, None, :] != np.stack(b)[None, :, :]).sum(axis=2).astype(float)

    @F.pandas_udf("array<struct<removed: int, added: int>>")
    def match(removed: pd.Series, added: pd.Series) -> pd.Series:
        return pd.Series([[{"removed": r, "added": c} for r, c in cheapest_pairs(differing(a, b))]
                          for a, b in zip(removed, added)])

    return match(removed, added)


def _in_parts(rows: DataFrame, block: Sequence[str], part_rows: int) -> DataFrame:
    """Adds ``part``: alike rows of both sides of a large block get the same number.

    Parts of the smaller side never have more rows than those of the larger one, so as
    many rows find a partner as in the whole block.
    """
    order = Window.partitionBy(*block, "added").orderBy("codes", "total_amount")
    n_added, n_removed = F.count_if("added"), F.count_if(~F.col("added"))
    sizes = (rows.groupBy(*block).agg(n_added.alias("n_added"), n_removed.alias("n_removed"))
             .where("n_added > 0 AND n_removed > 0")
             .withColumns({"more": F.greatest("n_added", "n_removed"), "fewer": F.least("n_added", "n_removed")})
             .withColumn("parts", F.least(F.ceil(F.col("more") / part_rows), "fewer"))
             .withColumn("least_size", F.ceil(F.col("fewer") / F.col("parts"))))
    own = F.when(F.col("added"), F.col("n_added")).otherwise(F.col("n_removed"))
    size = F.when(own == F.col("fewer"), F.col("least_size")).otherwise(
        F.greatest("least_size", F.floor(F.col("more") / F.col("parts"))))
    return (rows.join(sizes, list(block)).withColumn("place", F.row_number().over(order) - 1)
            .withColumn("part", F.least(F.floor(F.col("place") / size), F.col("parts") - 1)))


def corrected_pairs(loaded: DataFrame, delivered: DataFrame, columns: Sequence[str], part_rows: int = PART_ROWS) -> DataFrame:
    """Pairs of a removed and an added trip of one file with the same pickup time and zone.

    Each row is in at most one pair. There are as many pairs as possible and, among such
    pairings, the fewest differing columns. A block of more than ``part_rows`` rows of one
    time and zone is cut into parts of alike rows first; it still has as many pairs, but
    only each part's differences are the fewest.
    """
    block = ["source_file", "tpep_pickup_datetime", "pu_location_id"]
    changed = surplus(loaded, delivered, ["source_file", *columns]).where("tpep_pickup_datetime IS NOT NULL")
    copies = F.explode(F.sequence(F.lit(1), F.abs("change").cast("int"))).alias("copy")
    rows = changed.select(*block, "total_amount", (F.col("change") > 0).alias("added"),
                          F.array(*[F.xxhash64(c) for c in columns]).alias("codes"), copies)
    side = lambda test: F.collect_list(F.when(test, F.struct("codes", "total_amount")))
    parts = (_in_parts(rows, block, part_rows).groupBy(*block, "part")
             .agg(side(~F.col("added")).alias("old"), side(F.col("added")).alias("new"))
             .where((F.size("old") > 0) & (F.size("new") > 0)))
    pairs = (parts.withColumn("pair", F.explode(_matched(F.col("old.codes"), F.col("new.codes"))))
             .select(*block, F.get("old", F.col("pair.removed")).alias("old"), F.get("new", F.col("pair.added")).alias("new")))
    differs = lambda name, i: F.get(F.col("old.codes"), i) != F.get(F.col("new.codes"), i)
    return pairs.select(*block, F.filter(F.array(*[F.lit(c) for c in columns]), differs).alias("changed_columns"),
                        F.col("old.total_amount").alias("total_before"), F.col("new.total_amount").alias("total_after"))
