"""Mix sources to target weights by balanced sampling with the cube method.

Each source gets a target number of words. Its documents are taken a whole number
of times plus once more with a probability, so that the expected words equal the
target. Drawing each document on its own would miss the target by chance. The
cube method instead moves the probabilities of a few documents at a time along
directions that leave the expected words and the expected number of documents
unchanged, until each is 0 or 1. At most two documents of a group remain
undecided.

Documents are dealt into groups of bounded size, by source and hash, and each
group is balanced by itself. What remains of all groups of a source is balanced
again in the same way, until one group per source is left; only its last two
documents are settled approximately. Only ids and sizes are shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage, row_key

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents balanced together by one task.
GROUP_ROWS = 4096


def word_count() -> Column:
    """Words between white space; null has none."""
    return F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   total_share: float = 1.5, max_copies: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    The total is ``total_share`` of all words, dealt out by weight. No source gives
    more than ``max_copies`` times its words; what it can't give is dealt out among
    the others by weight.
    """
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_, left = {}, names, total_share * sum(sizes.values())
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if weight[s] * unit > max_copies * sizes[s]]
        if not full:
            return targets | {s: weight[s] * unit for s in open_}
        targets |= {s: max_copies * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def balance(chance: np.ndarray, size: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1, keeping their sum and their sum weighted by size.

    Up to two probabilities stay between 0 and 1, unless ``land`` is set: then first
    the number of documents and at last the words may change a little.
    """
    p = chance.astype(float).tolist()
    s = size.astype(float).tolist()
    draws = iter(np.random.default_rng(seed).random(2 * len(p) + 8).tolist())
    active: list[int] = []
    waiting = [i for i in range(len(p)) if 0 < p[i] < 1][::-1]

    def move(units: list[int], direction: list[float]) -> None:
        ahead = min(((1 - p[i]) / d if d > 0 else -p[i] / d) for i, d in zip(units, direction) if d)
        back = min((p[i] / d if d > 0 else (p[i] - 1) / d) for i, d in zip(units, direction) if d)
        step = ahead if next(draws) * (ahead + back) < back else -back
        for i, d in zip(units, direction):
            p[i] = min(max(p[i] + step * d, 0.0), 1.0)
            if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                p[i] = round(p[i])

    while True:
        active = [i for i in active if 0 < p[i] < 1]
        while waiting and len(active) < 3:
            active.append(waiting.pop())
        equal = next(((a, b) for k, a in enumerate(active) for b in active[:k] if s[a] == s[b]), None)
        if equal:
            move(list(equal), [1.0, -1.0])
        elif len(active) == 3:
            a, b, c = (s[i] for i in active)
            scale = max(abs(b - c), abs(c - a), abs(a - b))
            move(active, [(b - c) / scale, (c - a) / scale, (a - b) / scale])
        elif land and len(active) == 2:
            a, b = (s[i] for i in active)
            move(active, [b / max(a, b), -a / max(a, b)])
        elif land and active:
            move(active, [1.0])
        else:
            return np.array(p)


def _balanced(rows: DataFrame, groups: Column, land: bool) -> DataFrame:
    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["order", "size", "doc_id", "row_key"], kind="stable")
        seed = int(frame["order"].iloc[0]) & 0x7FFFFFFF
        frame["chance"] = balance(frame["chance"].to_numpy(), frame["size"].to_numpy(), seed, land)
        return frame.drop(columns="group")

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return (rows.withColumn("group", F.pmod(F.col("order"), groups).cast("long"))
            .groupBy("source_number", "group").applyInPandas(settle, schema))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = 1.5,
                max_copies: float = 2.0, group_rows: int = GROUP_ROWS) -> DataFrame:
    """How often each document is taken.

    Returns one row for each row of ``docs``: doc_id, size (words), source_size,
    target (of its source), taken (words the mix takes, copies counted), copies and
    row_key. Reruns give the same result.

    A null source is a source of its own, with the last weight. Documents without
    words, null texts among them, are not taken. Repeated rows count and are drawn
    one by one. Other columns are ignored.
    """
    stage = Stage(docs.sparkSession, "mix")
    sized = stage.write(docs.select("doc_id", row_key().alias("row_key"), "source", word_count().alias("size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    targets = source_targets({r["source"]: r["words"] for r in totals}, weights, total_share, max_copies)
    number = {r["source"]: i for i, r in enumerate(sorted(totals, key=lambda r: (r["source"] is None, r["source"] or "")))}
    plan = docs.sparkSession.createDataFrame(
        [(number[r["source"]], r["source"], r["words"], targets[r["source"]],
          targets[r["source"]] / r["words"] if r["words"] else 0.0, -(-r["n"] // group_rows)) for r in totals],
        "source_number int, name string, source_size long, target double, rate double, groups long")

    rows = (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select("source_number", "doc_id", "row_key", "size", "source_size", "target", "groups",
                    F.floor("rate").alias("whole"), (F.col("rate") - F.floor("rate")).alias("chance"),
                    F.xxhash64("doc_id", "row_key").alias("order")))
    empty = rows.where("size = 0").withColumns({"chance": F.lit(0.0), "whole": F.lit(0).cast("long")})
    most = max((-(-r["n"] // group_rows) for r in totals), default=1)
    undecided, done = rows.where("size > 0"), [empty]
    while most > 1:
        moved = stage.write(_balanced(undecided, F.col("groups"), land=False))
        undecided = moved.where("chance > 0 and chance < 1").withColumns({
            "groups": F.ceil(F.col("groups") * 2 / group_rows), "order": F.xxhash64("order")})
        done.append(moved.where("chance = 0 or chance = 1"))
        most = -(-most * 2 // group_rows)
    done.append(_balanced(undecided, F.lit(1), land=True))
    decided = done[0]
    for more in done[1:]:
        decided = decided.unionByName(more)
    copies = (F.col("whole") + F.round("chance")).cast("long")
    return decided.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"),
                          copies.alias("copies"), "row_key")
