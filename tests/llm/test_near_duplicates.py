import random
import re

import pytest

from cabworks.llm import near_duplicates as module
from cabworks.llm.near_duplicates import near_duplicates
from tests.llm.helpers import documents


def plain_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1))} if words else set()


def plain_components(texts):
    """Compare all pairs of a small table."""
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("more_pivots", [2, 16])
def test_components_match_all_pairs(spark, monkeypatch, more_pivots):
    monkeypatch.setattr(module, "MORE_PIVOTS", more_pivots)
    rng = random.Random(4)
    say = lambda n: [f"v{rng.randrange(300)}" for _ in range(n)]
    texts = [None, "", " \n", "a", "A", "a b", "a b c", "É b c d", "é b c d", "x y z", "x y z"]
    for group in range(6):
        base = say(rng.choice([12, 60, 250]))
        texts += [edited(rng, base, rng.randrange(1 + len(base) // 20)) for _ in range(25)]
    chain = say(400)  # neighbours are linked, the ends are not
    for _ in range(12):
        texts.append(" ".join(chain))
        chain = chain[12:] + say(12)
    texts += [" ".join(say(200) + texts[20].split()[:50]) for _ in range(10)] + texts[30:34]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_alike_texts_are_compared_once(spark, monkeypatch):
    """Long texts of one template share many rooms, and sketches can't tell them apart, but none are linked."""
    rng, rounds = random.Random(5), []
    compare = module._compared
    monkeypatch.setattr(module, "_compared", lambda *args: rounds.append(compare(*args)) or rounds[-1])
    base = [f"v{rng.randrange(10**6)}" for _ in range(4000)]
    texts = [edited(rng, base, 90) for _ in range(60)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_components(texts)
    pairs = [(r.a, r.b) for found in rounds for r in found.collect()]
    assert len(rounds) > 1 and 0 < len(pairs) == len(set(pairs)) <= 60 * 59 // 2


def test_tables(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    ids = sorted(texts)
    expected = {ids[i]: (n, ids[c]) for i, (n, c) in plain_components([texts[i] for i in ids]).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()} == expected


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_pairs_share_a_room(percent):
    assert (1 - (percent / 100) ** module.BAND_ROWS) ** module.bands_for(percent) <= 1e-12


def test_odd_rows(spark):
    docs = documents(spark, [(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, None), (7, "f")]).toDF(
        "doc_id", "text", "node", "room", "root")
    rows = near_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (0, 5, False), (5, 5, True), (5, 5, True), (7, 7, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
