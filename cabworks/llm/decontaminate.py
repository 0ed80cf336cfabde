"""Benchmark decontamination with suffix arrays over the training texts.

Each shard of training documents is turned into word numbers and its suffixes
are sorted. Every suffix of the benchmark items is then looked up by binary
search for its first window of words, which yields all verbatim occurrences and where
they stand. Occurrences that follow each other in both texts are one match, so every
match is as long as the texts agree. Only suffixes that begin with enough words known to
the benchmark are sorted, since no other can match, so a shard's array is far smaller
than its text.

The documents stay where they are: the benchmark travels to them, one block of bounded
size at a time. With more than one block, what each finds is written to shared storage
and put together by document, without the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabworks.llm.staging import Stage, keyed
from cabworks.llm.words import LETTERED, in_blocks, word_hashes

#: Characters of benchmark text that are broadcast and searched together.
BENCHMARK_BLOCK_CHARS = 8_000_000


@dataclass
class TestSuffixes:
    """The distinct windows of some benchmark items, in word numbers."""

    vocabulary: np.ndarray   # sorted word hashes; a word's number is its place + 1
    windows: np.ndarray      # one row each, zeros after the end of a short item
    lengths: np.ndarray
    names: np.ndarray        # item ids
    begins: np.ndarray       # where each window's places begin in the next two, and where the last one's end
    items: np.ndarray        # a place: number of an item in ``names``
    starts: np.ndarray       # and the word of it where the window stands


def test_suffixes(item_ids: list[str], texts: list[str | None], window: int) -> TestSuffixes:
    words = word_hashes(texts, LETTERED)
    vocabulary = np.unique(words.hashes)
    numbers = (np.searchsorted(vocabulary, words.hashes) + 1).astype(np.uint32)
    found: dict[bytes, list[tuple[int, int]]] = {}
    for item, (a, b) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
        for start in range(a, max(b - window, a) + 1) if b > a else ():
            found.setdefault(numbers[start:min(start + window, b)].tobytes(), []).append((item, start - a))
    rows = np.zeros((len(found), window), np.uint32)
    lengths = np.zeros(len(found), np.int64)
    for i, key in enumerate(found):
        row = np.frombuffer(key, np.uint32)
        rows[i, :len(row)], lengths[i] = row, len(row)
    places = np.array([place for held in found.values() for place in held], np.int64).reshape(-1, 2)
    begins = np.cumsum([0, *map(len, found.values())])
    return TestSuffixes(vocabulary, rows, lengths, np.array(item_ids, object), begins, places[:, 0], places[:, 1])


def _sortable(rows: np.ndarray) -> np.ndarray:
    """Rows of numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(rows.astype(">u4")).view(f"S{4 * rows.shape[1]}").ravel()


def occurrences(numbers: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """Start and window of every occurrence in a shard's word numbers (0: unknown word)."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(tests.lengths) or not len(numbers):
        return none
    window = tests.windows.shape[1]
    padded = np.concatenate([numbers, np.zeros(window, numbers.dtype)])
    unknown = np.flatnonzero(padded == 0)
    known = unknown[np.searchsorted(unknown, np.arange(len(numbers)))] - np.arange(len(numbers))
    starts = np.flatnonzero(known >= tests.lengths.min())
    if not len(starts):
        return none
    suffixes = padded[starts[:, None] + np.arange(window)]
    suffixes[np.arange(window) >= known[starts][:, None]] = 0
    keys = _sortable(suffixes)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    last = tests.windows.copy()
    last[np.arange(window) >= tests.lengths[:, None]] = 0xFFFFFFFF
    low = np.searchsorted(keys, _sortable(tests.windows), "left")
    high = np.searchsorted(keys, _sortable(last), "right")
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
    return starts[order[low[which] + within]], which


def _longest(text: np.ndarray, start: np.ndarray, which: np.ndarray, tests: TestSuffixes) -> np.ndarray:
    """Occurrences of windows joined to matches: rows of (text, start, length, item, start in the item)."""
    count = np.diff(tests.begins)[which]
    each = np.repeat(np.arange(len(which)), count)
    place = np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count) + tests.begins[which[each]]
    text, start, length, item, at = text[each], start[each], tests.lengths[which[each]], tests.items[place], tests.starts[place]
    order = np.lexsort((start, start - at, item, text))
    text, start, length, item, at = (x[order] for x in (text, start, length, item, at))
    new = np.ones(len(text), bool)
    new[1:] = ((text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (start[1:] - at[1:] != start[:-1] - at[:-1])
               | (start[1:] != start[:-1] + 1))
    first = np.flatnonzero(new)
    last = np.append(first, len(text))[1:] - 1
    return np.stack([text[first], start[first], start[last] - start[first] + length[first], item[first], at[first]], axis=1)


Match = tuple[int, int, str, int]


def _search(texts: list[str | None], tests: TestSuffixes) -> Iterator[tuple[int, list[Match], list[str]]]:
    """For each text: its number of words, the longest matches and all items found."""
    for part in in_blocks(texts):
        words = word_hashes(part, LETTERED)
        place = np.searchsorted(tests.vocabulary, words.hashes)
        place[place == len(tests.vocabulary)] = 0
        known = (tests.vocabulary[place] == words.hashes if len(tests.vocabulary)
                 else np.zeros(len(words.hashes), bool))
        numbers = np.where(known, place + 1, 0).astype(np.uint32)
        # A zero between texts keeps windows inside one text.
        inner = words.offsets[1:-1]
        starts, which = occurrences(np.insert(numbers, inner, 0), tests)
        text = np.searchsorted(inner + np.arange(len(part) - 1), starts, "left")
        rows = _longest(text, starts - text - words.offsets[text], which, tests)
        ends = np.searchsorted(rows[:, 0], np.arange(len(part) + 1))
        for i, (a, b) in enumerate(zip(ends[:-1], ends[1:])):
            matches = [(start, length, tests.names[item], at) for _, start, length, item, at in rows[a:b].tolist()]
            yield int(words.offsets[i + 1] - words.offsets[i]), _outermost(matches), sorted({m[2] for m in matches})


def _outermost(matches: list[Match]) -> list[Match]:
    """Matches that lie in no other one, by start; of equal ones the first item's stays."""
    kept, end = [], 0
    for match in sorted(matches, key=lambda m: (m[0], -m[1], m[2], m[3])):
        if match[0] + match[1] > end:
            kept.append(match)
            end = match[0] + match[1]
    return kept


_FOUND = "n_words long, matches array<struct<start: long, length: long, item_id: string, item_start: long>>"
_OVERLAP = f"{_FOUND}, n_hit long, n_items long, items_sha256 string, contaminated boolean"
_COLUMNS = ["n_words", "matches", "n_hit", "n_items", "items_sha256", "contaminated"]


def _overlap(n_words: int, matches: list[Match], items: list[str], one_in: int) -> dict:
    hit = end = 0
    for start, length, _, _ in matches:
        hit += start + length - max(start, end)
        end = start + length
    return {"n_words": n_words, "n_hit": hit, "n_items": len(items),
            "items_sha256": hashlib.sha256(",".join(items).encode()).hexdigest(), "contaminated": hit > 0 and one_in * hit >= n_words,
            "matches": [dict(start=s, length=n, item_id=item, item_start=at) for s, n, item, at in matches]}


def _benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[TestSuffixes]:
    """The benchmark's windows in blocks, each made when the one before is done with; one at least."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").toLocalIterator():
        if row.text and row.item_id is not None:
            if size + len(row.text) > BENCHMARK_BLOCK_CHARS and ids:
                yield test_suffixes(ids, texts, window)
                ids, texts, size = [], [], 0
            ids.append(row.item_id)
            texts.append(row.text)
            size += len(row.text)
    yield test_suffixes(ids, texts, window)


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` with a struct column ``overlap``: what each text shares with the benchmark.

    Words are runs of letters, digits and characters beyond ASCII, A-Z in lower
    case. A window is ``window`` consecutive words of an item, or the whole item if
    it has fewer. ``overlap`` holds n_words, n_hit (words inside any occurrence of a
    window), n_items and items_sha256 (items with occurring windows), contaminated
    (whether at least one in ``one_in`` words is hit) and matches: where text and an item
    agree for a window or longer, as far as they do (start and length in words, the item,
    and the word of it where the match starts). A match inside a longer one is left out.

    Null and empty texts have no words and are clean. Repeated items count once,
    and items without id or words are ignored. Documents are judged row by row, so
    repeated or null ids and further columns do no harm. A column ``overlap`` is replaced.
    A task holds one block of the benchmark, whatever the benchmark's size.
    """
    context = docs.sparkSession.sparkContext
    blocks = _benchmark_blocks(benchmark, window)
    block, following = next(blocks), next(blocks, None)
    if following is None:
        shared = context.broadcast(block)

        @F.pandas_udf(_OVERLAP)
        def overlap(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([_overlap(*found, one_in) for found in _search(texts.tolist(), shared.value)], columns=_COLUMNS)

        return docs.withColumn("overlap", overlap(F.col("text")))

    stage = Stage(docs.sparkSession, "contamination")
    texts = keyed(docs).select("_id", "_key", "row.text")
    parts = []
    while block is not None:
        parts.append(stage.write(_found_in(texts, context.broadcast(block))))
        block, following = following, next(blocks, None)
    together = lambda column: F.flatten(F.collect_list(column))
    found = reduce(DataFrame.unionAll, parts).groupBy("_id", "_key").agg(
        F.max("n_words").alias("n_words"), together("matches").alias("matches"), together("items").alias("items"))

    @F.pandas_udf(_OVERLAP)
    def add_up(n_words: pd.Series, matches: pd.Series, items: pd.Series) -> pd.DataFrame:
        plain = lambda held: _outermost([(m["start"], m["length"], m["item_id"], m["item_start"]) for m in held])
        return pd.DataFrame([_overlap(n, plain(m), sorted(set(i)), one_in) for n, m, i in zip(n_words, matches, items)],
                            columns=_COLUMNS)

    judged = found.select("_id", "_key", add_up("n_words", "matches", "items").alias("_overlap"))
    return keyed(docs).join(judged, ["_id", "_key"]).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "overlap"], F.col("_overlap").alias("overlap"))


def _found_in(texts: DataFrame, shared: Broadcast) -> DataFrame:
    """What one block of the benchmark has in common with each text."""

    @F.pandas_udf(f"{_FOUND}, items array<string>")
    def find(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(n, [dict(start=s, length=k, item_id=item, item_start=at) for s, k, item, at in matches], items)
                             for n, matches, items in _search(texts.tolist(), shared.value)], columns=["n_words", "matches", "items"])

    return texts.select("_id", "_key", find("text").alias("found")).select("_id", "_key", "found.*")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    return contamination(rows, benchmark, window, one_in).where(~F.col("overlap.contaminated")).select("row.*")
