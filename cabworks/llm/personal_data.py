"""Personal data: fixed patterns, and a conditional random field for looser forms.

E-mail addresses, IP addresses, card numbers and international phone numbers follow
strict patterns. Other forms (a phone number without country code, an address
spelled out, an identity number) depend on the words around them. A linear-chain
conditional random field over word shapes finds these. It is trained from a small
labelled table and decoded in numpy batches.

Such data always holds a digit or an at sign, so only the words around those are
decoded; elsewhere every word is ordinary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds the field adds.
LOOSE_KINDS = ("contact", "identity")
LABELS = ("other", *LOOSE_KINDS)

# Made-up examples; [kind words] marks personal data, all other words are ordinary.
LABELLED = """
call me at [contact (555) 010-7713] today
or ring [contact 555-010-2231] after six
phone [contact 020 7946 0958] for details
my mobile is [contact 07700 900123] thanks
tel: [contact 030 123456] Berlin
telephone [contact (068) 555-0113] or write
cell [contact 555.010.8842] any time
write to [contact ann (at) example (dot) org] please
mail [contact ben [at] mail [dot] net] about it
email [contact c.lee (at) example (dot) com] now
her ssn is [identity 078-05-1120] on file
ssn: [identity 219-09-9999] was used
passport [identity 123456789] expires soon
passport no [identity X1234567] was lost
account number [identity 12345678] at the bank
licence number [identity D1234567] of the driver
iban [identity DE00123456780000000000] for transfers
version 2.0 of the program has 14 new parts
on 12/05/2021 we met 30 people in room 101
it costs 300 dollars or 299.99 with tax
see pages 120-134 and 200-210 of part 2
in 1999 and 2004 the team won 3-2 and 4-1
the number 4785380592391139 stands between words
order 66 and 1234567890123456 of them
token 04dbebab91ab85687d33 was here at 10:30
between 1000 and 2000 words, about 15%
from 2024-07-01 to 2024-09-30 there were 92 days
look at 5 of the 12 items @ home
le 14 mai 1987 dans 3 villes et 20 rues
am 3. Mai 2011 mit 250 Seiten und 12 Bildern
+1 (017) 555-7713 is a full number
server 97.51.17.173 answers in 20 ms
license version 2.0 January 2004
a@b and x = 5 @ 3
""".strip().splitlines()

#: Words of a sequence that are worked on as one row.
PIECE_WORDS = 64
_TRIGGER = re.compile(r"[0-9@]+|[(\[]at[)\]]")
_WORD = re.compile(r"\S+")
#: Code points on both sides of a trigger that are decoded with it.
CONTEXT = 40
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and start."""
    found: list[Span] = []
    end, at = 0, text.find("@")
    while at >= 0:
        domain = _EMAIL_DOMAIN.match(text, at)
        start = at
        while domain and start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if domain and start < at:
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def shape(word: str) -> str:
    """Upper case, lower case and digits as A, a and 9, with long runs cut to four."""
    kinds = re.sub(r"[^\W\d_]", lambda m: "A" if m[0].isupper() else "a", re.sub(r"\d", "9", word[:40]))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", re.sub(r"a+", "a", kinds))


def _features(words: list[str]) -> list[list[str]]:
    shapes = ["<", *map(shape, words), ">"]
    plain = ["<", *(re.sub(r"\W", "", w.lower()) for w in words), ">"]
    out = []
    for i in range(1, len(words) + 1):
        near = [p for p in plain[max(i - 3, 0):i] if p and not p[0].isdigit()]
        out.append([f"shape={shapes[i]}", f"word={plain[i]}", f"before={shapes[i - 1]}", f"after={shapes[i + 1]}",
                    f"digits={sum(c.isdigit() for c in words[i - 1]) // 3}", "bias", *(f"cue={p}" for p in near)])
    return out


@dataclass
class RandomField:
    """A linear-chain conditional random field: a weight for each feature and each step."""

    names: dict[str, int]
    weights: np.ndarray
    steps: np.ndarray

    def emissions(self, sequences: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of every label for every word, in pieces padded to the longest, and the pieces' lengths."""
        pieces = [(words, a) for words in sequences for a in range(0, len(words), PIECE_WORDS)]
        lengths = np.array([min(len(words) - a, PIECE_WORDS) for words, a in pieces])
        out = np.zeros((len(pieces), lengths.max(), len(LABELS)))
        for row, n, (words, a) in zip(out, lengths, pieces):
            # Features look at three words before and one after, also beyond the piece.
            before = min(a, 3)
            for place, features in zip(row, _features(words[a - before:a + n + 1])[before:before + n]):
                place += self.weights[[self.names[f] for f in features if f in self.names]].sum(axis=0)
        return out, lengths

    def decode(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The best labels of each sequence, by Viterbi over the whole batch.

        Each piece of a sequence is solved for every label that the word before it may
        have. Chaining the pieces then gives the best path of the whole sequence.
        """
        if not sequences:
            return []
        scores, lengths = self.emissions(sequences)
        ends = np.cumsum([-(-len(words) // PIECE_WORDS) for words in sequences])
        begins = np.concatenate([[0], ends[:-1]])
        best, back = scores[:, None, 0] + self.steps, []
        best[begins] = scores[begins, None, 0]
        for t in range(1, scores.shape[1]):
            through = best[:, :, :, None] + self.steps
            running = (t < lengths)[:, None, None]
            back.append(np.where(running, through.argmax(axis=2), np.arange(len(LABELS))).astype(np.int8))
            best = np.where(running, through.max(axis=2) + scores[:, None, t], best)
        last, before = best[:, 0].argmax(axis=1), np.zeros(len(scores), int)
        for begin, end in zip(begins, ends):
            if end - begin > 1:
                value, came = best[begin, 0], []
                for piece in range(begin + 1, end):
                    through = value[:, None] + best[piece]
                    came.append(through.argmax(axis=0))
                    value = through.max(axis=0)
                last[end - 1] = value.argmax()
                for piece in range(end - 1, begin, -1):
                    last[piece - 1] = before[piece] = came[piece - begin - 1][last[piece]]
        path, rows = [last], np.arange(len(scores))
        for choice in reversed(back):
            path.append(choice[rows, before, path[-1]])
        path = np.stack(path[::-1], axis=1)
        return [np.concatenate([path[i, :lengths[i]] for i in range(a, b)]) for a, b in zip(begins, ends)]


def parse_labelled(line: str) -> tuple[list[str], list[int]]:
    """Words and labels of a line in which [kind words] marks personal data."""
    words, labels, label = [], [], 0
    for word in line.split():
        if word[0] == "[" and word[1:] in LOOSE_KINDS:
            label = LABELS.index(word[1:])
            continue
        closes = label and word.endswith("]") and word not in ("[at]", "[dot]")
        words.append(word[:-1] if closes else word)
        labels.append(label)
        label = 0 if closes else label
    return words, labels


def train_field(lines: list[str] = LABELLED, rounds: int = 150, ridge: float = 0.02) -> RandomField:
    """Maximum likelihood by gradient steps, with forward and backward sums over all lines at once."""
    examples = [parse_labelled(line) for line in lines]
    features = [_features(words) for words, _ in examples]
    names = {f: i for i, f in enumerate(sorted({f for s in features for w in s for f in w}))}
    size, length, kinds = len(examples), max(len(w) for w, _ in examples), len(LABELS)
    active = np.zeros((size, length, len(names)))
    truth, mask = np.zeros((size, length, kinds)), np.zeros((size, length, 1))
    for i, (s, (_, labels)) in enumerate(zip(features, examples)):
        for t, (word, label) in enumerate(zip(s, labels)):
            for f in word:
                active[i, t, names[f]] += 1
            truth[i, t, label] = mask[i, t] = 1
    true_steps = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:])
    field = RandomField(names, np.zeros((len(names), kinds)), np.zeros((kinds, kinds)))
    total = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    speed = [np.zeros_like(field.weights), np.zeros_like(field.steps)]
    for _ in range(rounds):
        score = active @ field.weights
        ahead, behind = [score[:, 0]], [np.zeros((size, kinds))]
        for t in range(1, length):
            ahead.append(np.where(mask[:, t], total(ahead[-1][:, :, None] + field.steps, 1) + score[:, t], ahead[-1]))
        for t in range(length - 1, 0, -1):
            behind.append(np.where(mask[:, t], total(field.steps + (score[:, t] + behind[-1])[:, None, :], 2), behind[-1]))
        behind.reverse()
        whole = total(ahead[-1], 1)[:, None]
        expected = np.stack([np.exp(a + b - whole) for a, b in zip(ahead, behind)], axis=1) * mask
        steps = sum((np.exp(ahead[t - 1][:, :, None] + field.steps + (score[:, t] + behind[t])[:, None, :] - whole[:, :, None])
                     * mask[:, t, :, None]).sum(axis=0) for t in range(1, length))
        slopes = (np.einsum("ntf,ntk->fk", active, truth - expected) - ridge * field.weights,
                  true_steps - steps - ridge * field.steps)
        for value, slope, v in zip((field.weights, field.steps), slopes, speed):
            v *= 0.8
            v += 0.03 * slope
            value += v
    return field


def _windows(text: str) -> Iterator[list[tuple[str, int, int]]]:
    """Words around digits and at signs, with their places; windows that touch are one."""
    begin = end = -1
    for m in _TRIGGER.finditer(text):
        if m.start() - CONTEXT > end:
            if end >= 0:
                yield [(w[0], w.start(), w.end()) for w in _WORD.finditer(text, begin, end)]
            begin = max(m.start() - CONTEXT, 0)
        end = min(m.end() + CONTEXT, len(text))
    if end >= 0:
        yield [(w[0], w.start(), w.end()) for w in _WORD.finditer(text, begin, end)]


#: Windows decoded together, and their words at most, unless one window has more.
BATCH, BATCH_WORDS = 512, 32_768


def loose_spans(texts: list[str], field: RandomField) -> list[list[Span]]:
    """What the random field finds in each text."""
    found: list[list[Span]] = [[] for _ in texts]
    batch: list[tuple[int, list[tuple[str, int, int]]]] = []
    size = 0

    def settle() -> None:
        for (i, words), labels in zip(batch, field.decode([[w for w, _, _ in words] for _, words in batch])):
            start = 0
            for stop in range(1, len(words) + 1):
                if stop == len(words) or labels[stop] != labels[start]:
                    if labels[start]:
                        found[i].append((LABELS[labels[start]], words[start][1], words[stop - 1][2]))
                    start = stop
        batch.clear()

    for i, text in enumerate(texts):
        for words in _windows(text):
            if len(batch) == BATCH or size + len(words) > BATCH_WORDS:
                settle()
                size = 0
            batch.append((i, words))
            size += len(words)
    settle()
    return found


def find_personal_data(docs: DataFrame, field: RandomField | None = None) -> DataFrame:
    """``docs`` with an array column ``personal`` of (kind, start, end).

    Positions are code points, end exclusive. Spans are ordered by kind as listed in
    BASE_KINDS and LOOSE_KINDS, then by start. A loose span that touches a strict one
    is left out. Null texts are empty and have none. Rows are read one by one, so
    their ids and further columns don't matter; a column ``personal`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field or train_field())

    @F.pandas_udf("array<struct<kind: string, start: int, end: int>>")
    def find(texts: pd.Series) -> pd.Series:
        texts = [t or "" for t in texts]
        out = []
        for text, loose in zip(texts, loose_spans(texts, shared.value)):
            spans = base_spans(text)
            extra = [s for s in loose if not any(s[1] < b and a < s[2] for _, a, b in spans)] if loose else []
            extra.sort(key=lambda s: (LOOSE_KINDS.index(s[0]), s[1]))
            out.append([{"kind": k, "start": a, "end": b} for k, a, b in spans + extra])
        return pd.Series(out)

    return docs.withColumn("personal", find(F.col("text")))
