import hashlib
import random

import pytest

from cabworks.llm.periodic_runs import periodic_runs
from cabworks.llm.queries import runs_digest
from tests.llm.helpers import documents


def plain_runs(words: list[str], min_length: int = 6, min_repeats: int = 4) -> list[tuple[int, int, int]]:
    """Runs by comparing all words at every distance."""
    out, n = [], len(words)
    for period in range(1, n // min_repeats + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            smaller = any(all(words[j] == words[j + p] for j in range(start, start + length - p)) for p in range(1, period))
            if length >= max(min_length, min_repeats * period) and not smaller:
                out.append((start, length, period))
            i += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(seed: int) -> str:
    """Words made up for this test, in loops of all lengths."""
    pick, words = random.Random(seed), []
    while len(words) < pick.randrange(90):
        words += [pick.choice("abcde"[:pick.choice([1, 2, 5])]) for _ in range(pick.randint(1, 9))] * pick.randint(1, 7)
    return pick.choice([" ", "\t \n", "  "]).join(words)


TEXTS = [made_up(i) for i in range(300)] + [
    None, "", " \n", "a " * 5, "a " * 6, "x" + " a" * 6 + " y", "A a " * 3, "a a " * 6, "b\x1fb\x0b" * 6,
    "é \U0001F600 " * 9, "w " * 50_000, " ".join(str(i) for i in range(3000)) + " " + "the end of all " * 500]


def test_equals_plain_search(spark):
    found = {r.doc_id: r for r in periodic_runs(documents(spark, TEXTS)).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS[:-2]):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == runs, text
        repeats = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in repeats)
    assert [tuple(r) for r in found[len(TEXTS) - 2].runs] == [(0, 50_000, 1)]
    assert [tuple(r) for r in found[len(TEXTS) - 1].runs] == [(3000, 2000, 4)]


def test_digests(spark):
    text = "z a a a a a a a b c b c b c b c b c"
    looped, plain = sorted(runs_digest(periodic_runs(documents(spark, [text, "one two"]))).collect(), key=lambda r: r.doc_id)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert tuple(looped)[1:] == (2, 8, 10, 2, 5000, sha("1,7,1\n8,10,2\n"), sha("z a b c"))
    assert tuple(plain)[1:] == (0, None, None, None, None, sha(""), sha("one two"))


def test_odd_rows(spark):
    docs = documents(spark, ["a " * 8] * 3).selectExpr("cast(null as long) as doc_id", "text", "1 as runs", "2 as found")
    assert [r.runs[0].length for r in periodic_runs(docs).collect()] == [8] * 3
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_repeats=2)
