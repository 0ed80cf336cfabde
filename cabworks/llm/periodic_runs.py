"""Stretches of words that repeat periodically, as boilerplate and generation loops do.

Basic factors are all stretches of 1, 2, 4, 8... words. Equal ones get equal names:
a factor is named by the pair of names of its halves. Within a run of period p, a
factor at least as long as p comes again exactly p words later, and neighbours do
too. So, for each length, the distance from every factor to its next occurrence is
taken where both fit in a window of twice the length, and each stretch of equal
distances is a run: it can't be extended, or the distance would go on. A period is
looked for at one length only, so no run is found twice.

Factors that occur once in a text are dropped at once; ordinary prose is finished
after a few lengths.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.llm.words import SPACED, in_blocks, mix, word_hashes

RUN = "struct<start: long, length: long, period: long>"


def _named(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal keys together, by place, and whether each is like the one before."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = np.zeros(len(keys), bool)
    same[1:] = ranked[1:] == ranked[:-1]
    return order, same


def find_runs(words: np.ndarray, offsets: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Runs in texts given as word hashes: rows of (text, start, length, period), in that order.

    ``offsets`` says where each text's words begin, and where the last one's end.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    places = np.arange(len(words))
    keys = mix(words ^ mix(text.astype(np.uint64) + np.uint64(1)))
    found, size = [], 1
    while len(places):
        order, same = _named(keys)
        again = np.flatnonzero(same)
        here, distance = places[order[again - 1]], places[order[again]] - places[order[again - 1]]
        near = (distance <= size) & (2 * distance > size)
        by_place = np.argsort(here[near])
        here, distance = here[near][by_place], distance[near][by_place]
        new = np.ones(len(here), bool)
        new[1:] = (here[1:] != here[:-1] + 1) | (distance[1:] != distance[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(here)))
        start, period = here[first], distance[first]
        found.append(np.stack([text[start], start - offsets[text[start]], count - 1 + period + size, period], axis=1))

        repeated = same.copy()
        repeated[:-1] |= same[1:]
        names = np.full(len(words) + size, -1)
        names[places[order[repeated]]] = np.cumsum(~same)[repeated]
        places = np.sort(places[order[repeated]])
        places = places[names[places + size] >= 0]
        keys = names[places] * len(words) + names[places + size]
        size *= 2
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    runs = runs[runs[:, 2] >= np.maximum(min_length, min_repeats * runs[:, 3])]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _collapse(text: str, runs: np.ndarray) -> str:
    """The text's words, joined by a space, without those that a run repeats."""
    words = text.encode("utf-8", "surrogatepass").split()
    if len(runs):
        steps = np.zeros(len(words) + 1, np.int64)
        np.add.at(steps, runs[:, 1] + runs[:, 3], 1)
        np.add.at(steps, runs[:, 1] + runs[:, 2], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Periodic runs of every document, and its text without the repeats.

    A run is a stretch of words with smallest period ``period`` that neither
    neighbouring word continues. It has at least ``min_length`` words and
    ``min_repeats`` (3 or more) periods. Words are divided by ASCII white space and
    compared as they are.

    Returns one row for each row of ``docs``: doc_id, ``runs`` (start, length and
    period in words, by start, then period) and ``collapsed``: the words, joined by
    one space, without those that some run holds after its first period. A null or
    empty text has no runs and collapses to an empty text. A null or repeated doc_id is
    an ordinary row. Other columns are ignored. A task holds some 100 bytes for each
    word of its longest text.
    """
    if min_repeats < 3:
        raise ValueError("runs of fewer than three periods aren't found")

    @F.pandas_udf(f"runs: array<{RUN}>, collapsed: string")
    def scan(texts: pd.Series) -> pd.DataFrame:
        runs, collapsed = [], []
        for block in in_blocks(list(texts)):
            words = word_hashes(block, SPACED, fold=False)
            rows = find_runs(words.hashes, words.offsets, min_length, min_repeats)
            ends = np.searchsorted(rows[:, 0], np.arange(len(block) + 1))
            for text, a, b in zip(block, ends[:-1], ends[1:]):
                runs.append([dict(start=s, length=n, period=p) for _, s, n, p in rows[a:b].tolist()])
                collapsed.append(_collapse(text or "", rows[a:b]))
        return pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return docs.select("doc_id", scan("text").alias("found")).select("doc_id", "found.*")
