"""Exact search for the largest inner products with a bit-sliced index.

Vectors are quantised to integers. The index stores a block of them by component and
bit: slice b of component j is a bitmap of the rows whose j-th value has bit b. For a
query, the slices are added with bitmap arithmetic, each as often as the query's value
says: a score comes out as bitmaps as well, for many rows with each machine operation.
The best rows are then chosen from the highest slice down, and where the last places
are tied, the smallest ids get them.

Blocks of the index and blocks of queries meet in a grid; both have a bounded size, so
a task needs bounded memory. What a task computes outweighs what it is sent at any size
of the table, although the work itself grows with queries times rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage

#: Values in a block of the index, queries in a block, and rows whose bitmaps are added at once.
BLOCK_VALUES, BLOCK_QUERIES, BITMAP_ROWS = 2**24, 2**15, 2**16
#: Queries are dealt into this many blocks at least, so that small tables are searched in parallel too.
LEAST_QUERY_BLOCKS = 8
#: Quantised values beyond this count as this; scores then fit into 64 bits.
LARGEST = 2**24

_INDEX = "block int, ids binary, lows binary, widths binary, slices binary"


def _quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, values) of the rows that take part."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    value = lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(
        F.greatest(F.lit(-2.0**40), F.least(F.lit(2.0**40), x.cast("double") * scale))))).cast("int")
    return (vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(F.forall("embedding", finite))
            .select("vec_id", F.transform("embedding", value).alias("values")))


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    out = np.zeros((len(values), width), np.int64)
    for row, v in zip(out, values):
        row[:len(v)] = v
    return out


def _slice_rows(ids: np.ndarray, values: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Rows by id as bitmaps: ids, each component's least value, its number of slices, and all slices."""
    order = np.argsort(ids, kind="stable")
    lows = values.min(axis=0)
    above = (values - lows)[order].T
    widths = np.array([int(v.max()).bit_length() for v in above], np.int64)
    size = -(-len(ids) // 8)
    slices = np.zeros((int(widths.sum()), size), np.uint8)
    at = 0
    for column, width in zip(above, widths):
        for bit in range(width):
            slices[at] = np.packbits((column >> bit & 1).astype(bool), bitorder="little")
            at += 1
    return ids[order].tobytes(), lows.tobytes(), widths.tobytes(), slices.tobytes()


def build_index(vectors: DataFrame, scale: int, blocks: int, width: int) -> DataFrame:
    """The bit-sliced index of quantised ``vectors``, dealt into ``blocks`` of even size."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[pd.DataFrame] = []
        for frame in frames:
            rows.append(frame)
            while sum(map(len, rows)) >= BITMAP_ROWS:
                held = pd.concat(rows)
                yield sliced(held[:BITMAP_ROWS])
                rows = [held[BITMAP_ROWS:]]
        if sum(map(len, rows)):
            yield sliced(pd.concat(rows))

    def sliced(frame: pd.DataFrame) -> pd.DataFrame:
        parts = _slice_rows(frame["vec_id"].to_numpy(np.int64), _matrix(frame["values"], width))
        return pd.DataFrame([(int(frame["part"].iloc[0]), *parts)], columns=["block", "ids", "lows", "widths", "slices"])

    dealt = _quantised(vectors, scale).repartition(blocks)
    return dealt.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(blocks))).mapInPandas(pack, _INDEX)


def _digits(value: int) -> Iterator[tuple[int, int]]:
    """(shift, 1 or -1): the fewest signed powers of two that add up to ``value``."""
    shift = 0
    while value:
        if value & 1:
            sign = 2 - value % 4
            yield shift, sign
            value -= sign
        value >>= 1
        shift += 1


def _add_up(columns: dict[int, list[int]]) -> list[int]:
    """Sum of bitmaps given by the power of two they stand for, as one bitmap for each power."""
    out: list[int] = []
    while columns:
        here, carried = columns.pop(len(out), []), columns.pop(len(out) + 1, [])
        while len(here) > 2:
            a, b, c = here.pop(), here.pop(), here.pop()
            odd = a ^ b
            carried.append((a & b) | (odd & c))
            here.append(odd ^ c)
        if len(here) == 2:
            carried.append(here[0] & here[1])
            here = [here[0] ^ here[1]]
        out.append(here[0] if here else 0)
        if carried:
            columns[len(out)] = carried
    return out


def _places(bitmap: int, most: int) -> list[int]:
    """The first ``most`` rows of a bitmap."""
    out = []
    while bitmap and len(out) < most:
        lowest = bitmap & -bitmap
        out.append(lowest.bit_length() - 1)
        bitmap ^= lowest
    return out


def _largest(score: list[int], rows: int, k: int) -> list[int]:
    """Places of the k largest scores among the bitmap ``rows``; tied last places go to the first rows."""
    sure, tied = 0, rows
    for bits in reversed(score):
        upper = tied & bits
        if sure.bit_count() + upper.bit_count() > k:
            tied = upper
        else:
            sure |= upper
            tied ^= upper
    found = _places(sure, k)
    return found + _places(tied, k - len(found))


class _Block:
    """A block of the index, ready to be searched. A bitmap is an integer with a bit for each row."""

    def __init__(self, ids: bytes, lows: bytes, widths: bytes, slices: bytes):
        self.ids = np.frombuffer(ids, np.int64)
        self.lows, self.widths = np.frombuffer(lows, np.int64), np.frombuffer(widths, np.int64)
        self.size, self.every = -(-len(self.ids) // 8), (1 << len(self.ids)) - 1
        bitmaps = iter([int.from_bytes(slices[i:i + self.size], "little") for i in range(0, len(slices), self.size)])
        self.slices = [[next(bitmaps) for _ in range(width)] for width in self.widths]
        self.inverse = [[self.every ^ bits for bits in column] for column in self.slices]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the block's k best rows, without the query's own."""
        columns: dict[int, list[int]] = {}
        constant = int(query @ self.lows)
        for value, column, inverse in zip(query.tolist(), self.slices, self.inverse):
            for shift, sign in _digits(value):
                # Subtracting a number is adding its inverse, up to a constant.
                constant -= 0 if sign > 0 else (2**len(column) - 1) << shift
                for power, bits in enumerate(column if sign > 0 else inverse, shift):
                    columns.setdefault(power, []).append(bits)
        score = _add_up(columns)
        own, after = (int(i) for i in np.searchsorted(self.ids, [query_id, query_id + 1]))
        best = np.array(_largest(score, self.every & ~((1 << after) - (1 << own)), k), np.int64)
        scores = np.full(len(best), constant, np.int64)
        for power, bits in enumerate(score):
            held = np.frombuffer(bits.to_bytes(self.size, "little"), np.uint8)
            scores += (held[best >> 3] >> (best & 7) & 1).astype(np.int64) << power
        return self.ids[best], scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def top_products(queries: DataFrame, vectors: DataFrame, k: int, scale: int = 64) -> DataFrame:
    """Each query's k rows of ``vectors`` with the largest inner products, by rank.

    Both frames have vec_id and embedding. A component x becomes the integer
    floor(scale * x), x as double. Returns query_id, rank (from 1), vec_id and score (the
    integer inner product). Ties go to the smaller vec_id. A query isn't compared with
    rows that have its own vec_id; with fewer than k other rows, all are returned.

    Rows without vec_id, and vectors that are null or hold a null or a component that
    isn't finite, take no part. Shorter vectors are filled up with zeros. Integers are
    held within 2**24 of zero. Repeated rows are rows of their own. An empty table
    gives an empty result. Other columns are ignored.
    """
    stage = Stage(vectors.sparkSession, "products")
    both = vectors.select("embedding", F.lit(0).alias("query")).unionAll(queries.select("embedding", F.lit(1)))
    size = both.agg(F.sum(1 - F.col("query")).alias("rows"), F.sum("query").alias("queries"),
                    F.max(F.size("embedding")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    blocks = -(-max(size["rows"] or 0, 1) * width // BLOCK_VALUES)
    parts = max(LEAST_QUERY_BLOCKS, -(-(size["queries"] or 0) // BLOCK_QUERIES))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    index = stage.write(build_index(vectors, scale, blocks, width)).withColumn("part", each(parts))
    asked = (_quantised(queries, scale).withColumn("part", F.pmod(F.xxhash64("vec_id", "values"), F.lit(parts)).cast("int"))
             .withColumn("block", each(blocks)))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        found = [_Block(*row) for row in held[["ids", "lows", "widths", "slices"]].itertuples(index=False)]
        for query_id, query in zip(wanted["vec_id"].tolist(), _matrix(wanted["values"], width)):
            hits = [block.search(query_id, query, k) for block in found]
            if hits:
                ids, scores = _best(*map(np.concatenate, zip(*hits)), k)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)

    hits = (index.groupBy("block", "part").cogroup(asked.groupBy("block", "part"))
            .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
