"""Which columns identify a row, and which columns follow from others.

A set of columns determines another column if rows that agree in the set never differ
in it, and is a key if no two different rows agree in the set. A small sample rules out
most sets. What is left is checked on all rows until every finding has been confirmed; so
a single exception anywhere refutes a finding. Rows that agree in a set agree in each of
its columns. So rows are distributed by one column, and each part checks all sets with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.session import settings

#: Rows drawn for each column to rule out sets early. This affects speed, never the result.
SAMPLE_ROWS = 1000
#: Rows drawn at random to find frequent values. This affects speed, never the result.
FREQUENCY_ROWS = 20_000
#: Rows that a part should hold. Rows of a value with more than twice as many aren't distributed by it.
PART_ROWS = 250_000

#: Each scan distributes the rows anew, so its shuffle files go as soon as it has ended.
SHUFFLES_REMOVED = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

ColumnSet = frozenset[int]


def _collected(codes: DataFrame) -> np.ndarray:
    found = codes.collect()
    return np.array(found, np.int64).reshape(len(found), len(codes.columns))


def _sample(codes: DataFrame, total: int) -> np.ndarray:
    """Some rows. For each column, rows of some values are drawn together, so that alike rows meet."""
    buckets = max(total // (4 * SAMPLE_ROWS), 1)
    drawn = [codes.where(F.pmod(F.col(c), F.lit(buckets)) == 0).limit(SAMPLE_ROWS) for c in codes.columns]
    return _collected(reduce(DataFrame.unionAll, drawn).distinct())


def _varying_in(rows: np.ndarray, sets: Iterable[ColumnSet]) -> dict[ColumnSet, ColumnSet]:
    """For each set, the columns in which some of these rows differ although they agree in the set."""
    ranks = np.stack([np.unique(c, return_inverse=True)[1] for c in rows.T], axis=1)
    values, out = len(ranks) + 1, {}
    for columns in sets:
        key, possible = np.zeros(len(ranks), np.int64), 1
        for c in columns:
            if possible * values >= 2**63:
                key, possible = np.unique(key, return_inverse=True)[1], values
            key, possible = key * values + ranks[:, c], possible * values
        order = np.argsort(key, kind="stable")
        together = np.flatnonzero(key[order][1:] == key[order][:-1])
        differs = ranks[order[together + 1]] != ranks[order[together]]
        out[columns] = frozenset(np.flatnonzero(differs.any(axis=0)).tolist())
    return out


def _varying_by_groups(codes: DataFrame, sets: list[ColumnSet]) -> dict[ColumnSet, ColumnSet]:
    """The same over a frame whose rows take few values in the sets: every row is grouped by each set's values."""
    columns, longest = codes.columns, max(map(len, sets))
    places = [F.struct(F.lit(n).alias("set"), *[F.lit(held[i] if i < len(held) else -1).alias(f"k{i}") for i in range(longest)])
              for n, held in enumerate(map(sorted, sets))]
    keys = [F.when(F.col(f"at.k{i}") >= 0, F.get(F.array(*columns), F.col(f"at.k{i}"))).alias(f"k{i}") for i in range(longest)]
    groups = (codes.withColumn("at", F.explode(F.array(*places))).groupBy(F.col("at.set").alias("set"), *keys)
              .agg(*[(F.min(c) != F.max(c)).alias(c) for c in columns]))
    found = groups.groupBy("set").agg(*[F.bool_or(c).alias(c) for c in columns]).collect()
    return {sets[r.set]: frozenset(i for i, c in enumerate(columns) if r[c]) for r in found}


def _varying_by_parts(codes: DataFrame, shared: int, sets: list[ColumnSet], parts: int) -> dict[ColumnSet, ColumnSet]:
    """The same for sets that all hold the column ``shared``, by whose values the rows are distributed."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = np.concatenate([np.empty((0, width), np.int64), *[b.to_numpy(np.int64) for b in batches]])
        _, place, copies = np.unique(rows[:, shared], return_inverse=True, return_counts=True)
        varying = _varying_in(rows[copies[place] > 1], sets)
        yield pd.DataFrame([(n, c) for n, s in enumerate(sets) for c in varying[s]], columns=["set", "column"], dtype="int32")

    width = len(codes.columns)
    found = codes.repartition(parts, codes.columns[shared]).mapInPandas(check, "set int, column int").distinct().collect()
    out: dict[ColumnSet, set[int]] = {s: set() for s in sets}
    for r in found:
        out[sets[r.set]].add(r.column)
    return {s: frozenset(c) for s, c in out.items()}


def _frequent_values(drawn: np.ndarray, total: int) -> list[dict[int, float]]:
    """For each column, about how many of all rows its frequent values have, from rows drawn at random."""
    out = []
    for column in drawn.T:
        values, copies = np.unique(column, return_counts=True)
        out.append({int(v): n * total / len(drawn) for v, n in zip(values, copies) if n > 1})
    return out


def _add_varying(varying: dict[ColumnSet, ColumnSet], codes: DataFrame, sets: list[ColumnSet], total: int,
                 frequent: list[dict[int, float]], slices: int = 1) -> None:
    """Add to ``varying`` what all rows show about these sets, or the rows of one in ``slices`` values.

    Each set is checked by its column with the least frequent values. Only columns in which a set
    isn't known to vary are compared.
    """
    by_column: dict[int | None, list[ColumnSet]] = {}
    for s in sets:
        by_column.setdefault(min(s, key=lambda c: (max(frequent[c].values(), default=0), c), default=None), []).append(s)
    parts = max(-(-total // (slices * PART_ROWS)), codes.sparkSession.sparkContext.defaultParallelism)
    for shared, held in by_column.items():
        wanted = {c for s in held for c in range(len(codes.columns)) if c in s or c not in varying[s]}
        rows = codes.select(*[c if i in wanted else F.lit(0).cast("bigint").alias(c) for i, c in enumerate(codes.columns)])
        if shared is None:
            found = [_varying_by_groups(rows, held)]
        else:
            by = F.col(codes.columns[shared])
            rows = rows.where(F.pmod(by, F.lit(slices)) == 0) if slices > 1 else rows
            often = [v for v, n in frequent[shared].items() if n > 2 * PART_ROWS * slices]
            found = [_varying_by_parts(rows.where(~by.isin(often)), shared, held, parts)]
            if often:
                found.append(_varying_by_groups(rows.where(by.isin(often)), held))
        for part in found:
            for s, columns in part.items():
                varying[s] |= columns


def minimal_findings(varying: dict[ColumnSet, ColumnSet], columns: int) -> list[tuple[ColumnSet, int | None]]:
    """Keys (column None) and determined columns that no smaller set gives."""
    keys: list[ColumnSet] = []
    determined: list[tuple[ColumnSet, int | None]] = []
    for columns_held in sorted(varying, key=len):
        if any(key <= columns_held for key in keys):
            continue
        if not varying[columns_held]:
            keys.append(columns_held)
            continue
        known = {c for smaller, c in determined if smaller <= columns_held}
        determined += [(columns_held, c) for c in range(columns)
                       if c not in columns_held and c not in varying[columns_held] and c not in known]
    return [(key, None) for key in keys] + determined


def column_dependencies(rows: DataFrame, columns: Sequence[str], largest: int = 3) -> DataFrame:
    """Minimal keys and dependencies among ``columns``, with sets of up to ``largest`` columns.

    Returns kind ('key' or 'determines'), column_set and determined_column (NULL for keys).
    Repeated rows count as one. NULL equals NULL, NaN equals NaN. The empty set determines a
    column with one value throughout. What a key determines isn't listed. Values are compared
    by their hash, which is different for any two numbers or times; texts could only be taken
    for equal by a 64-bit collision. ``rows`` is read several times. Only findings
    reach the driver, and two samples: at most ``SAMPLE_ROWS`` rows a column, and about ``FREQUENCY_ROWS``.
    """
    spark = rows.sparkSession
    codes = rows.select(*[F.xxhash64(c).alias(f"c{i}") for i, c in enumerate(columns)])
    total = codes.count()
    sets = [frozenset(s) for size in range(largest + 1) for s in combinations(range(len(columns)), size)]
    drawn = _collected(codes.sample(min(1.0, FREQUENCY_ROWS / max(total, 1)), seed=1))
    varying = _varying_in(np.concatenate([_sample(codes, total), drawn]), sets)
    frequent = _frequent_values(drawn, total)
    # Rows of some values rule out most of what the samples left, before all rows are read.
    for slices in [n for n in (total // PART_ROWS, total // (20 * PART_ROWS)) if n > 3] + [1]:
        confirmed: set[ColumnSet] = set()
        while True:
            findings = minimal_findings(varying, len(columns))
            open_sets = sorted({s for s, _ in findings} - confirmed, key=lambda s: (len(s), sorted(s)))
            if not open_sets:
                break
            if slices > 1 and not confirmed:
                open_sets = [s for s in sets if len(s | varying[s]) < len(columns)]
            with settings(spark, SHUFFLES_REMOVED):
                _add_varying(varying, codes, open_sets, total, frequent, slices)
            confirmed |= set(open_sets)
    named = [("key" if c is None else "determines", [columns[i] for i in sorted(s)], None if c is None else columns[c])
             for s, c in findings]
    return spark.createDataFrame(named, "kind string, column_set array<string>, determined_column string")
