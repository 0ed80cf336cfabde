"""Near duplicates: a similarity join of word-shingle sets by pivots.

How many shingles two sets don't share is a metric, so distances to a pivot document
tell which other documents can't be near each other. Unrelated texts are about equally
far from everything, where this tells nothing, so documents are first dealt into rooms
in which texts are alike. A room holds the documents that agree in the smallest hashes
of their sets under some random orders. There are as many rooms for each document as
it takes for two sets at the least similarity that links them to miss each other in
every room with a probability below 1e-12: 48 at 0.85, 70 at 0.80.

Every document carries a parity sketch: 512 bits, each telling whether an even or odd
number of its shingles fell there. Sketches never differ in more bits than the sets do
in shingles, so they rule out pairs without a look at the sets.

In each room one pivot is compared with all documents. Then, round by round, more
pivots are drawn, sixteen times as many each time, and compared only with documents
that are not yet connected to them and that neither the triangle inequality nor the
sketches rule out. A room is settled when it is connected or all its documents have
been pivots. So a group of thousands of near copies takes a few comparisons for each
copy, and no link between different components is missed. Links are verified on the
whole sets, and no pair is compared twice, however many rooms it shares.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.llm.components import connected_components
from cabworks.llm.staging import Stage, row_key
from cabworks.llm.words import in_blocks, mix, shingle_sets
from cabworks.operators.joins import bounded_broadcast

#: Smallest hashes that make a room's key, and how likely a linked pair may share no room.
BAND_ROWS, MISSED = 5, 1e-12
#: Growth of the number of pivots in a room from one round to the next.
MORE_PIVOTS = 16
#: Rows of (id, hash) sent to all tasks at most; beyond it texts are joined by a shuffle.
BROADCAST_ROWS = 500_000

SKETCH_WORDS = 8
SKETCH = [f"s{i}" for i in range(SKETCH_WORDS)]


def bands_for(percent: int) -> int:
    """Rooms for each document, so that sets at ``percent`` % similarity share one."""
    agree = (min(percent, 99) / 100) ** BAND_ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-agree))


def room_keys(sets: list[np.ndarray], bands: int) -> np.ndarray:
    """The rooms of each set, which must not be empty: one key for each band."""
    orders = mix(np.arange(1, 2 * bands * BAND_ROWS + 1, dtype=np.uint64))
    masks, factors = orders[::2], orders[1::2] | np.uint64(1)
    hashes, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    smallest = np.stack([np.minimum.reduceat((hashes ^ m) * f, begins) for m, f in zip(masks, factors)], axis=1)
    keys = np.tile(np.arange(bands, dtype=np.uint64), (len(sets), 1))
    for k in range(BAND_ROWS):
        keys = mix(keys + smallest[:, k::BAND_ROWS])
    return keys.view(np.int64)


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """64 * SKETCH_WORDS parities for each set, none empty."""
    hashes, begins = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    bits = np.uint64(1) << (hashes & np.uint64(63))
    word = (hashes >> np.uint64(6)) % np.uint64(SKETCH_WORDS)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bits, np.uint64(0)), begins)
                     for w in range(SKETCH_WORDS)], axis=1).view(np.int64)


def _fingerprints(width: int, bands: int):
    @F.pandas_udf("n_shingles long, set_id binary, rooms array<long>, sketch array<long>")
    def fingerprints(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for block in in_blocks(texts.tolist()):
            sets = shingle_sets(block, width)
            full = [s for s in sets if len(s)]
            marks = zip(room_keys(full, bands), parity_sketches(full)) if full else iter(())
            rows.extend((len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), *next(marks)) if len(s)
                        else (0, None, None, None) for s in sets)
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "rooms", "sketch"])

    return fingerprints


def _sets_of(width: int):
    @F.pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([s.view(np.int64) for block in in_blocks(texts.tolist()) for s in shingle_sets(block, width)])

    return sets


def _differing(one, other):
    """Bits in which two sketches differ; each argument gives a column by its name."""
    bits = [F.bit_count(one(c).bitwiseXOR(other(c))) for c in SKETCH]
    return sum(bits[1:], bits[0])


def _compared(pairs: DataFrame, sets: DataFrame, stage: Stage) -> DataFrame:
    """Pairs (a, b) with the sizes of their sets' intersection and union."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return stage.write(pairs.join(one, "a").join(other, "b").select(
        "a", "b", common.alias("common"), (F.size("of_a") + F.size("of_b") - common).alias("either")))


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Groups of documents connected by similarity.

    A document's set holds the distinct shingles of ``width`` words (between white
    space, A-Z in lower case); a shorter text is one shingle. Two documents are linked
    when their sets' intersection is at least ``percent`` % of their union. Returns
    one row for each row of ``docs``: doc_id, n_shingles, component_id (the smallest
    doc_id reachable by links), kept (true for one document of each group, false for
    the others) and row_key.

    Null texts and texts without words have no shingles, are linked with nothing and
    kept. Null ids count only where a group has no other, and rows that repeat id and
    text are kept or dropped alike. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "near-duplicates")
    fingerprints = _fingerprints(width, bands_for(percent))
    documents = stage.write(docs.select("doc_id", row_key().alias("row_key"), fingerprints(F.col("text")).alias("f"))
                            .select("doc_id", "row_key", "f.*"))
    # Equal sets are one node from here on.
    nodes = stage.write(documents.where("n_shingles > 0").dropDuplicates(["set_id"])
                        .withColumn("node", F.monotonically_increasing_id()))
    in_rooms = nodes.select("node", F.explode("rooms").alias("room"))
    rooms = (in_rooms.groupBy("room").agg(F.count(F.lit(1)).alias("members"), F.min(F.struct(F.xxhash64("node"), "node")).alias("first"))
             .where("members > 1").select("room", "members", F.col("first.node").alias("pivot")))
    shared = stage.write(in_rooms.join(stage.write(rooms), "room"))
    # Sketches join only now, when most documents have turned out to be alone in their rooms.
    sketches = nodes.select("node", F.col("n_shingles").alias("n"), *[F.get("sketch", F.lit(i)).alias(c) for i, c in enumerate(SKETCH)])
    of_pivot = sketches.select(F.col("node").alias("pivot"), F.struct("n", *SKETCH).alias("other"))
    members = stage.write(
        shared.join(sketches, "node").join(of_pivot, "pivot")
        .withColumn("far", _differing(lambda c: F.col(c), lambda c: F.col(f"other.{c}")))
        .withColumn("rank", F.pmod(F.xxhash64("node"), F.lit(2**40)) / 2.0**40 * F.col("members"))
        .select("room", "members", "node", "n", *SKETCH, "far", "rank", "pivot", F.col("other.n").alias("pivot_n")))

    texts = docs.withColumn("row_key", row_key()).select("doc_id", "row_key", "text")
    wanted = stage.write(members.select("node").distinct().join(nodes.select("node", "doc_id", "row_key"), "node"))
    wanted = wanted.toDF("node", "_id", "_key")
    sets = stage.write(texts.join(bounded_broadcast(wanted, BROADCAST_ROWS),
                                  (F.col("row_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")))
                       .dropDuplicates(["node"]).select("node", _sets_of(width)(F.col("text")).alias("shingles")))

    linked = F.col("common") * 100 >= F.col("either") * percent
    # A link allows so many differing shingles for the sizes of both sets.
    allowed = lambda differing, a, b: differing * (100 + percent) <= (a + b) * (100 - percent)
    first = _compared(members.where((F.col("node") != F.col("pivot")) & allowed(F.col("far"), F.col("n"), F.col("pivot_n")))
                      .select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).distinct(), sets, stage)
    roots = connected_components(first.where(linked), stage)
    compared = first.select("a", "b")

    done, pivots = 0, MORE_PIVOTS
    while True:
        placed = (members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
        open_rooms = (placed.groupBy("room").agg(F.min("root").alias("low"), F.max("root").alias("high"))
                      .where("low != high").select("room"))
        members_left = stage.write(placed.where(F.col("members") > done).join(stage.write(open_rooms), "room", "left_semi"))
        if members_left.isEmpty():
            break
        left = members_left.where(F.col("rank") >= done).alias("x")
        chosen = members_left.where((F.col("rank") >= done) & (F.col("rank") < pivots)).alias("p")
        fits = lambda differing: allowed(differing, F.col("x.n"), F.col("p.n"))
        near = ((F.col("x.root") != F.col("p.root")) & fits(F.abs(F.col("x.n") - F.col("p.n")))
                & fits(F.abs(F.col("x.far") - F.col("p.far")))
                & fits(_differing(lambda c: F.col(f"x.{c}"), lambda c: F.col(f"p.{c}"))))
        pairs = left.join(chosen, F.col("x.room") == F.col("p.room")).where(near).select(
            F.least("x.node", "p.node").alias("a"), F.greatest("x.node", "p.node").alias("b")).distinct()
        latest = _compared(pairs.join(compared, ["a", "b"], "left_anti"), sets, stage)
        compared = compared.union(latest.select("a", "b"))
        found = latest.where(linked)
        root_of = lambda side: members_left.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")).distinct()
        bridges = found.join(root_of("a"), "a").join(root_of("b"), "b").select(
            F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        above = connected_components(bridges, stage).toDF("root", "above")
        every = members.select("node").distinct().join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        roots = stage.write(every.join(above, "root", "left").select("node", F.coalesce("above", "root").alias("root")))
        done, pivots = pivots, pivots * MORE_PIVOTS

    group_of = stage.write(nodes.select("node", F.col("set_id").alias("_set")).join(roots, "node", "left")
                           .select("_set", F.coalesce("root", "node").alias("group")))
    grouped = stage.write(documents.drop("rooms", "sketch").join(group_of, F.col("set_id") == F.col("_set"), "left").drop("_set", "set_id"))
    lowest = stage.write(grouped.where("group is not null").groupBy(F.col("group").alias("_group")).agg(
        F.min("doc_id").alias("component_id"),
        F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_key"))).alias("keep")))
    stays = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("row_key") == F.col("keep.row_key"))
    return grouped.join(lowest, F.col("group") == F.col("_group"), "left").select(
        "doc_id", "n_shingles", F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (F.col("group").isNull() | stays).alias("kept"), "row_key")
