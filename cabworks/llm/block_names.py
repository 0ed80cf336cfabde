"""Exact duplicates by naming: equal texts get equal integers, unequal ones never do.

A text is cut into blocks of fixed size. The distinct blocks of all documents are
sorted and numbered, which replaces every block by an integer. Adjacent integers
are then paired, the distinct pairs sorted and numbered in turn, and so on until
one integer stands for the whole text. Since numbers are given to distinct
values, not computed from them, two texts share a name only if they are equal.

Texts are shuffled once, to find the distinct blocks (copies are combined before
the shuffle). Each document refers to its blocks by a hash that is verified to
belong to one block only and is widened if it doesn't, so everything later moves
integers. The number of levels is the logarithm of the longest text.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage, row_key

BLOCK_CHARS = 4096


def normalised_text() -> Column:
    """The text with A-Z in lower case and nothing else changed; null is empty."""
    return F.translate(F.coalesce(F.col("text"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _hash(n: int, block: Column) -> Column:
    return F.xxhash64(F.lit(n), block)


def _number(distinct: DataFrame, *keys: str) -> DataFrame:
    """Distinct rows with an integer each: the partition, then the rank inside it."""
    return distinct.sortWithinPartitions(*keys).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(blocks: DataFrame, stage: Stage, pointer: Callable[[int, Column], Column]) -> tuple[DataFrame, int]:
    """Names by pointer, and how many hashes a pointer needs to be unambiguous."""
    width = 0
    while True:
        width += 1
        keys = [f"h{i}" for i in range(width)]
        found = blocks.select(*[pointer(i, F.col("block")).alias(k) for i, k in enumerate(keys)], "block").distinct()
        names = stage.write(_number(found, "block").drop("block"))
        if names.groupBy(*keys).count().where("count > 1").isEmpty():
            return names, width


def name_texts(docs: DataFrame, block_chars: int = BLOCK_CHARS,
               pointer: Callable[[int, Column], Column] = _hash, stage: Stage | None = None) -> DataFrame:
    """Each row of ``docs`` with its text's name.

    Returns row (a number of the row), doc_id, row_key, text_sha256, and level and
    name, which together are equal for equal normalised texts only.
    """
    stage = stage or Stage(docs.sparkSession, "names")
    cut = F.regexp_extract_all("block", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    whole = docs.select("doc_id", "text", normalised_text().alias("block"))
    blocks = F.when(F.length("block") == 0, F.array(F.lit(""))).otherwise(cut)
    names, width = _named_blocks(whole.select(F.explode(blocks).alias("block")), stage, pointer)

    keys = [f"h{i}" for i in range(width)]
    rows = stage.write(whole.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", row_key().alias("row_key"),
        F.sha2("block", 256).alias("text_sha256"),
        F.transform(blocks, lambda b: F.struct(*[pointer(i, b).alias(k) for i, k in enumerate(keys)])).alias("blocks")))
    level, done = 0, []
    current = stage.write(rows.select("row", F.size("blocks").alias("left"), F.posexplode("blocks").alias("place", "b"))
                          .select("row", "left", "place", "b.*").join(names, keys)
                          .select("row", "left", "place", "name"))
    while True:
        done.append(current.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
        rest = current.where("left > 1")
        if rest.isEmpty():
            break
        even = F.col("place") % 2 == 0
        pairs = stage.write(
            rest.groupBy("row", F.floor(F.col("place") / 2).cast("int").alias("place"),
                         F.ceil(F.col("left") / 2).cast("int").alias("left"))
            .agg(F.max(F.when(even, F.col("name"))).alias("a"),
                 F.coalesce(F.max(F.when(~even, F.col("name"))), F.lit(-1)).alias("b")))
        names = stage.write(_number(pairs.select("a", "b").distinct(), "a", "b"))
        current = stage.write(pairs.join(names, ["a", "b"]).select("row", "left", "place", "name"))
        level += 1
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return rows.drop("blocks").join(named, "row")


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS,
                     pointer: Callable[[int, Column], Column] = _hash) -> DataFrame:
    """Which document stays of each group of equal texts.

    Texts are equal when they are the same after lower-casing A-Z. The row with
    the largest doc_id stays; null ids count as smallest, and of rows that repeat
    an id one stays. Returns one row for each row of ``docs``: doc_id, keep_id,
    group_size, kept, text_sha256 (of the normalised text) and row_key. Null texts
    are empty texts, and all empty texts are equal. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "exact-duplicates")
    named = stage.write(name_texts(docs, block_chars, pointer, stage))
    groups = stage.write(named.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row")).alias("keep")))
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256", "row_key")
