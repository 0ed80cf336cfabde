"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are read as classes: insult or threat (with a weight), target, intent, negation,
reported speech, or anything else. Small transducers each follow one pattern through a
clause: an insult beside its target, a threat between an intent and its target, a
negation, a report. They run composed, and label every insult or threat by the clause
it completes: insult, threat, denied, reported, or alone if it completes none. A
document is scored by the weights of what its clauses match, so a word that stands
alone or is denied counts less than the same word said to someone.

The insult words and stems of each language, and how much each kind of match
counts, are learned from a bounded sample of labelled rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words the grammar knows without labels, by class.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "pathetic", "worthless", "disgusting", "clown")
THREATS = ("kill", "hurt", "destroy", "beat", "punish")
INTENTS = ("will", "ll", "going", "gonna", "shall", "should", "must", "want", "werde", "werden", "vais", "va", "voy", "vamos")
TARGETS = ("you", "your", "he", "she", "they", "them", "him", "her", "tu", "vous", "du", "ihr", "sie", "usted", "ustedes")
NEGATIONS = ("not", "never", "no", "isn", "aren", "ne", "pas", "nicht", "kein", "nunca")
REPORTS = ("said", "says", "called", "wrote", "quoted", "claims", "dit", "sagte", "dijo")
SEED_WEIGHTS = dict.fromkeys(INSULTS, 5.0) | dict.fromkeys(THREATS, 1.5)
KINDS = ("alone", "insult", "threat", "denied", "reported")
#: Effects before any label is seen, in the order of ``Grammar.features``; labels move them as far as there are any.
PRIOR_EFFECTS = (-3.5, 3.0, 8.0, 20.0, 0.5, 1.0, 1.5, 0.5)

#: Labelled rows to learn from, on average over samples.
SAMPLE_ROWS = 20_000
#: Toxic documents a word or stem must occur in to be learned.
MIN_DOCUMENTS = 4
STEM_CHARS = range(3, 9)
#: A word of a pattern counts where it stands and for this many words, less one, after it.
REACH = 4
#: Words and clause ends. Digits and signs inside a clause are skipped.
_TOKEN = re.compile(r"[^\W\d_]+|[.!?;:\n]")
_MEMORY = 300_000

# Each transducer maps (state, word class) to the next state.
# ``near`` stays on for some words after its trigger, ``rest`` until the clause ends,
# and ``follow`` counts how many classes of a pattern have come in their order.


def near(trigger: str):
    return lambda state, kind: REACH if kind == trigger else max(state - 1, 0)


def rest(trigger: str):
    return lambda state, kind: 1 if kind == trigger or state else 0


#: State of ``follow`` before its pattern begins: classes matched, words left for the next one, complete.
IDLE = (0, 0, False)


def follow(*pattern: str):
    """Follows word classes that come in this order, each within reach of the one before."""
    last = len(pattern) - 1

    def step(state, kind):
        matched, left, _ = state
        if kind == pattern[matched]:
            return min(matched + 1, last), REACH - 1, matched == last
        if matched and kind == pattern[matched - 1]:
            return matched, REACH - 1, False
        return (matched, left - 1, False) if left > 1 else IDLE

    return step


#: Class orders that complete a clause, and what they make of the insult or threat in them.
PATTERNS = {("target", "insult"): "insult", ("insult", "target"): "insult", ("intent", "threat", "target"): "threat"}


def compose(*machines):
    """One machine that runs all of them, as a table filled when a transition is first taken."""
    table: dict[tuple[tuple, str], tuple] = {}

    def step(state: tuple, kind: str) -> tuple:
        if (state, kind) not in table:
            table[state, kind] = tuple(m(s, kind) for m, s in zip(machines, state))
        return table[state, kind]

    return step


def stems(word: str) -> Iterator[str]:
    """The word, and its beginnings marked by a star."""
    yield word
    for n in STEM_CHARS:
        if n < len(word):
            yield word[:n] + "*"


@dataclass
class Grammar:
    """Weights of insult and threat terms, and of the kinds of match in a document."""

    terms: dict[str, float] = field(default_factory=lambda: dict(SEED_WEIGHTS))
    effects: np.ndarray = field(default_factory=lambda: np.array(PRIOR_EFFECTS))

    def __post_init__(self):
        self._known: dict[str, tuple[str, float]] = dict.fromkeys(".!?;:\n", ("end", 0.0))
        for kind, words in (("target", TARGETS), ("intent", INTENTS), ("negation", NEGATIONS), ("report", REPORTS)):
            self._known.update(dict.fromkeys(words, (kind, 0.0)))
        self._step = compose(near("negation"), rest("report"), *[follow(*p) for p in PATTERNS])

    def __getstate__(self):
        return {"terms": self.terms, "effects": self.effects}

    def __setstate__(self, state):
        self.__init__(**state)

    def classify(self, word: str) -> tuple[str, float]:
        known = self._known.get(word)
        if known is None:
            weight = max(self.terms.get(t, 0.0) for t in stems(word))
            known = ("threat" if word.startswith(THREATS) else "insult", weight) if weight else ("other", 0.0)
            if len(self._known) < _MEMORY:
                self._known[word] = known
        return known

    def _clause(self, clause: list[tuple[str, float]]) -> list[tuple[str, float]]:
        """What each insult or threat of one clause completes, with its weight."""
        label: dict[int, str] = {}
        held: list[list[int]] = [[] for _ in PATTERNS]
        state = (0, 0, *[IDLE] * len(PATTERNS))
        for i, (kind, weight) in enumerate(clause):
            state = self._step(state, kind)
            if weight:
                label[i] = "denied" if state[0] else "alone"
            for (pattern, name), at, words in zip(PATTERNS.items(), state[2:], held):
                if at == IDLE:
                    words.clear()
                elif weight and kind in pattern:
                    words.append(i)
                if at[2]:
                    label.update({w: name for w in words if label[w] != "denied"})
        return [("reported" if state[1] else name, clause[i][1]) for i, name in label.items()]

    def matches(self, text: str | None) -> list[tuple[str, float]]:
        """Kind and weight of every insult or threat in the text."""
        found, clause = [], []
        for word in [*_TOKEN.findall((text or "").lower()), "."]:
            kind, weight = self.classify(word)
            if kind != "end":
                clause.append((kind, weight))
                continue
            if any(w for _, w in clause):
                found += self._clause(clause)
            clause = []
        return found

    def features(self, text: str | None) -> list[float]:
        """1, weight by kind of match, the strongest completed clause, and weight for the text's length.

        The last leaves out the strongest word that stands alone: one such word says little, many do.
        """
        found = self.matches(text)
        if not found:
            return [1.0] + [0.0] * (len(PRIOR_EFFECTS) - 1)
        by_kind = [min(sum(w for k, w in found if k == kind), 40.0) / 10 for kind in KINDS]
        said = [w for k, w in found if k in ("insult", "threat")]
        more = sum(w for k, w in found if k not in ("denied", "reported")) - max((w for k, w in found if k == "alone"), default=0.0)
        return [1.0, *by_kind, max(said, default=0.0) / 5, 100 * more / (100 + len(text))]

    def score(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([self.features(t) for t in texts]).reshape(-1, len(PRIOR_EFFECTS))
        return 1 / (1 + np.exp(-np.clip(x @ self.effects, -30, 30)))


def _fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.3) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards the prior effects."""
    prior = np.array(PRIOR_EFFECTS)
    w = prior.copy()
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - ridge * (w - prior)), -2, 2)
    return w


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """A grammar from texts (doc_id, text) and labels (doc_id, toxic 0 or 1).

    A document with several labels is toxic if one says so. ``sample_rows`` labelled
    ids are drawn by a hash; if there are fewer, all are used. Without toxic and clean
    rows the built-in words and effects are used.
    """
    marked = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = min(1.0, sample_rows / max(marked.count(), 1))
    drawn = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    rows = (docs.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(drawn), "doc_id").select("text", "toxic"))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for toxic, texts in frame.groupby("toxic")["text"]:
                found = Counter()
                for text in texts:
                    found.update({s for w in set(_TOKEN.findall(text.lower())) for s in stems(w)})
                found[""] = len(texts)
                yield pd.DataFrame({"term": list(found), "toxic": toxic, "n": list(found.values())})

    counts = (rows.mapInPandas(count, "term string, toxic int, n long").groupBy("term")
              .agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
                   F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"))
              .where(F.col("bad") >= MIN_DOCUMENTS).toPandas().set_index("term"))
    if "" not in counts.index or not counts.loc["", "good"]:
        return Grammar()
    bad, good = counts.loc[""]
    counts = counts.drop(index="")
    odds = lambda n, total: np.log((n + 0.5) / (total - n + 0.5))
    # The lower end of the log odds ratio, so that rare words need to be clearer.
    weight = odds(counts["bad"], bad) - odds(counts["good"], good) - 2 * np.sqrt(1 / (counts["bad"] + 0.5) + 1 / (counts["good"] + 0.5))
    function_words = {*TARGETS, *INTENTS, *NEGATIONS, *REPORTS}
    learned = {t: float(w) for t, w in weight.items() if w > 1 and t not in function_words}
    grammar = Grammar(terms=SEED_WEIGHTS | {t: max(w, SEED_WEIGHTS.get(t, 0.0)) for t, w in learned.items()})
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = pd.DataFrame([shared.value.features(t) for t in frame["text"]], columns=[f"x{i}" for i in range(len(PRIOR_EFFECTS))])
            yield x.assign(toxic=frame["toxic"].to_numpy())

    table = rows.mapInPandas(measure, ", ".join(f"x{i} double" for i in range(len(PRIOR_EFFECTS))) + ", toxic int").toPandas()
    table = table.sort_values(list(table.columns))
    grammar.effects = _fit(table.drop(columns="toxic").to_numpy(), table["toxic"].to_numpy())
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.7) -> DataFrame:
    """``docs`` with score (0 to 1, higher: likelier toxic) and predicted (1 from ``threshold``).

    Only the text is looked at; other columns are kept, but for ones named score or
    predicted, which are replaced. Null and empty texts get the score of a text
    without any match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("score", score(F.col("text"))).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
