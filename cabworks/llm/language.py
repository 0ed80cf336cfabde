"""Language identification by prediction with partial matching.

Each language has a tree of byte contexts of up to ``depth`` bytes. A byte is coded
in the longest context that has seen it; every shorter step costs an escape. The
language whose frozen statistics code a text in the fewest bits is its language.

The trees are learned from a bounded sample of labelled rows. Contexts and code
lengths are kept in sorted arrays that cover all languages at once, so a task
scores a block of texts with a few array lookups for each byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabworks.llm.words import BLOCK_CHARS, LOWER, in_blocks

#: Longest context in bytes. Contexts and the byte after them fit 32 bits.
DEPTH = 3
#: Rows to learn from for each language, on average over samples.
SAMPLE_ROWS = 1000
UNDETERMINED = "und"


def _bytes(texts: list[str | None], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts, each after ``depth`` line ends, and where each begins."""
    gap = b"\n" * depth
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    ends = np.cumsum([len(r) + depth for r in raw])
    return LOWER[np.frombuffer(gap + gap.join(raw) + gap, np.uint8)], np.concatenate([[0], ends]) + depth


def _strings(data: np.ndarray, order: int) -> np.ndarray:
    """For each byte, the ``order`` bytes before it and itself as one integer."""
    out = data.astype(np.uint32)
    for k in range(1, order + 1):
        out[k:] |= data[:-k].astype(np.uint32) << np.uint32(8 * k)
    return out


def _rows(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.searchsorted(keys, wanted)
    place[place == len(keys)] = 0
    return place, keys[place] == wanted


@dataclass
class ContextTrees:
    """Per order: strings seen with their code length in bits, contexts with their escape."""

    languages: list[str]
    strings: list[np.ndarray]
    bits: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    @classmethod
    def learn(cls, languages: list[str], counts: pd.DataFrame, depth: int) -> ContextTrees:
        """From columns order, string, language (its number) and n."""
        trees = cls(languages, [], [], [], [])
        for order in range(depth + 1):
            part = counts[counts["order"] == order]
            keys, row = np.unique(part["string"].to_numpy(np.uint32), return_inverse=True)
            n = np.zeros((len(keys), len(languages)))
            n[row, part["language"].to_numpy(int)] = part["n"].to_numpy(float)
            contexts, inside = np.unique(keys >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, inside, n)
            np.add.at(kinds, inside, n > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                bits = np.log2((total + kinds)[inside] / n)
            below = trees.code_lengths(keys, order - 1)
            trees.strings.append(keys)
            trees.bits.append(np.where(n > 0, bits, escapes[inside] + below).astype(np.float32))
            trees.contexts.append(contexts)
            trees.escapes.append(escapes.astype(np.float32))
        return trees

    def code_lengths(self, strings: np.ndarray, order: int) -> np.ndarray:
        """Bits each language spends on the last byte of each string."""
        if order < 0:
            return np.full((len(strings), len(self.languages)), 8.0, np.float32)
        if order < 3:
            strings = strings & np.uint32((1 << 8 * (order + 1)) - 1)
        place, seen = _rows(self.strings[order], strings)
        out = self.bits[order][place]
        missing = np.flatnonzero(~seen)
        if len(missing):
            rest = strings[missing]
            context, known = _rows(self.contexts[order], rest >> np.uint32(8))
            out[missing] = self.code_lengths(rest, order - 1) + self.escapes[order][context] * known[:, None]
        return out

    def total_bits(self, texts: list[str | None]) -> np.ndarray:
        """Code length of each text in each language."""
        depth = len(self.strings) - 1
        data, begins = _bytes(texts, depth)
        bits = self.code_lengths(_strings(data, depth), depth)
        sums = np.zeros((len(data) + 1, bits.shape[1]))
        np.cumsum(bits, axis=0, dtype=float, out=sums[1:])
        return sums[begins[1:] - depth] - sums[begins[:-1]]


def learn_languages(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, depth: int = DEPTH) -> ContextTrees:
    """Context trees from rows of (doc_id, text, lang).

    ``sample_rows`` rows of each language are drawn by a hash of doc_id; a language
    with fewer rows gives all. Rows without text or language are left out.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return ContextTrees([], [], [], [], [])
    drawn = F.lit(False)
    for lang, n in sizes.items():
        chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < 1_000_000 * min(1.0, sample_rows / n)
        drawn = F.when(F.col("lang") == lang, chance).otherwise(drawn)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                for block in in_blocks(texts.tolist()):
                    data, begins = _bytes(block, depth)
                    inside = np.ones(len(data), bool)
                    for k in range(depth):
                        inside[begins[:-1] - 1 - k] = False
                    inside[len(data) - depth:] = False
                    for order in range(depth + 1):
                        strings, n = np.unique(_strings(data, order)[inside], return_counts=True)
                        yield pd.DataFrame({"order": order, "string": strings.astype(np.int64),
                                            "language": languages.index(lang), "n": n})

    counts = (rows.where(drawn).select("lang", "text")
              .mapInPandas(count, "order int, string long, language int, n long")
              .groupBy("order", "string", "language").agg(F.sum("n").alias("n")).toPandas())
    return ContextTrees.learn(languages, counts, depth)


def has_letter() -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` with lang_pred and score.

    ``lang_pred`` is the language with the shortest code; equal lengths go to the
    first by name. ``score`` is its probability among the languages given the text.
    A text that is null or has no letter, or any text if no language was learned,
    is undetermined (``und``, score 0). Only the text is looked at; other columns are
    kept, but for ones named lang_pred or score, which are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        names, scores = [], []
        chars = max(BLOCK_CHARS * 2 // len(model.languages), 1)
        for block in in_blocks(texts.tolist(), chars):
            bits = model.total_bits(block)
            best = bits.argmin(axis=1)
            shorter = bits.min(axis=1, keepdims=True) - bits
            names.extend(model.languages[i] for i in best)
            scores.extend(1 / np.exp2(np.maximum(shorter, -1000)).sum(axis=1))
        return pd.DataFrame({"lang_pred": names, "score": scores})

    if not trees.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = docs.withColumn("_found", identify(F.col("text")))
    return found.withColumns({
        "lang_pred": F.when(has_letter(), F.col("_found.lang_pred")).otherwise(F.lit(UNDETERMINED)),
        "score": F.when(has_letter(), F.col("_found.score")).otherwise(F.lit(0.0))}).drop("_found")
