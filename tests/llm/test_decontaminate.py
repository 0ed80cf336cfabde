import hashlib
import random
import re

import pytest

from cabworks.llm.decontaminate import contamination, decontaminate
from tests.llm.helpers import documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items):
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        x = words(item)
        for i in range(max(len(x) - 13, 0) + 1) if x else ():
            window = x[i:i + 13]
            for j in range(len(w) - len(window) + 1):
                if w[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item_id))
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), \
        len(hit) > 0 and 20 * len(hit) >= len(w)


def plain_matches(text, items):
    """Where a text and an item agree for a window or longer, by extending every pair of equal words."""
    w, found = words(text), []
    for item_id, item in items:
        x = words(item)
        for s in range(len(w)):
            for at in range(len(x)):
                if w[s] == x[at] and not (s and at and w[s - 1] == x[at - 1]):
                    n = 1
                    while s + n < len(w) and at + n < len(x) and w[s + n] == x[at + n]:
                        n += 1
                    if n >= min(13, len(x)):
                        found.append((s, n, str(item_id), at))
    return [m for m in sorted(set(found), key=lambda m: (m[0], -m[1], m[2], m[3])) if not any(
        o[0] <= m[0] and m[0] + m[1] <= o[0] + o[1] and (o[0], -o[1], o[2], o[3]) < (m[0], -m[1], m[2], m[3]) for o in found)]


@pytest.mark.parametrize("block_chars", [8_000_000, 40])
def test_matches_a_plain_search(spark, monkeypatch, block_chars):
    monkeypatch.setattr("cabworks.llm.decontaminate.BENCHMARK_BLOCK_CHARS", block_chars)
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "日本", "c3"]
    say = lambda n: rng.choice([" ", ", ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([20, 30, 13, 12, 5, 14, 60])] + [(7, None), (8, "!?"), (9, ""), (2, say(13)), (None, say(13))]
    texts = [None, "", "?!", say(1), say(400), items[0][1], items[0][1] + " " + items[5][1], "x " * 300 + items[1][1].upper(), "y " * 250 + items[2][1] + " z" * 9,
             "q " + items[3][1] + " é", items[6][1][:40], items[5][1] + " " + items[5][1]] + [
             "w " * rng.randint(0, 300) + " ".join(items[6][1].split()[a:a + 15]) + " v" for a in range(9)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    items = [x for x in items if x[0] is not None]
    found = contamination(documents(spark, texts), bench).orderBy("doc_id").select("text", "overlap.*").collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == plain_overlap(r.text, items), r.text
        assert [tuple(m) for m in r.matches] == plain_matches(r.text, items)


def test_tables(spark, sf_small):
    docs, bench = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    items = [(r.item_id, r.text) for r in bench.collect()]
    docs = docs.limit(60)
    for r in contamination(docs, bench).select("text", "overlap.*").collect():
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == plain_overlap(r.text, items)


def test_removal_and_empty_tables(spark):
    item = "one two three four five six seven eight nine ten eleven twelve thirteen"
    docs = documents(spark, [item, "clean text", None, item]).withColumnRenamed("source", "overlap_source")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate(docs, bench).collect()) == [1, 2]
    assert decontaminate(docs, bench.limit(0)).count() == 4
    assert decontaminate(docs.limit(0), bench).columns == docs.columns
